"""Normalization of names and email addresses for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_nfkd(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFKD", text), na_action="ignore"
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words with accents stripped. Null input returns null.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF, and only for
    non-ASCII text.
    """
    non_ascii_text = F.when(F.octet_length(text) != F.length(text), text)
    unaccented = F.regexp_replace(
        F.pandas_udf(_normalize_nfkd, "string")(non_ascii_text), r"\p{M}+", ""
    )
    return F.regexp_extract_all(
        F.lower(F.coalesce(unaccented, text)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def name_key(text: Column) -> Column:
    """Build a match key from the sorted words so that word order is ignored; empty if there are no words."""
    return F.concat_ws(" ", F.sort_array(words(text)))


def normalize_email(email: Column) -> Column:
    """Lowercase and trim an email address. Placeholders without an ``@`` become null."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))
