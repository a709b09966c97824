"""Tests that compare approximate aggregation jobs with exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import reports
from riskloom.plans import reporting
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import COUNTRY_RATINGS, TRANSACTIONS
from riskloom.statements import build_statement
from tests.support import RATINGS, collect_by_key, create_database, create_typed_df


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward_bank):
    return samples / "sf0.1" if request.param == "sample" else awkward_bank


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    amounts_query = f"""
        SELECT origin_country, transaction_type, list(transaction_amount ORDER BY transaction_amount)
        FROM ({build_statement("typed_transactions")})
        WHERE transaction_amount IS NOT NULL
        GROUP BY ALL"""
    groups = {
        (origin, txn_type): np.array(amounts)
        for origin, txn_type, amounts in create_database(folder)
        .sql(amounts_query)
        .fetchall()
    }
    estimates = collect_by_key(
        reporting.approx_amount_quantiles(spark, folder),
        "origin_country",
        "transaction_type",
    )
    assert {key: row.amount_count for key, row in estimates.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for key, amounts in groups.items():
        tolerance = 0.001 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[key][3:]):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert np.abs(ranks - quantile * len(amounts)).min() <= tolerance


def test_active_clients_are_counted_over_the_last_91_days(spark, folder):
    payments_query = f"""
        SELECT destination_country, transaction_date, list(client_id)
        FROM ({build_statement("typed_transactions")}) JOIN country_ratings ON country = destination_country
        WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL"""
    payers = defaultdict(dict)
    for country, day, clients in create_database(folder).sql(payments_query).fetchall():
        payers[country][day] = clients
    estimates = collect_by_key(
        reporting.approx_active_clients(spark, folder),
        "destination_country",
        "transaction_date",
    )
    assert len(estimates) == sum(map(len, payers.values()))
    for (country, day), row in estimates.items():
        window_clients = (
            clients
            for payment_day, clients in payers[country].items()
            if 0 <= (day - payment_day).days <= 90
        )
        assert row[2:] == (
            len(payers[country][day]),
            pytest.approx(len(set().union(*window_clients)), rel=0.04),
        )


def test_active_client_estimates_are_accurate_beyond_sketch_capacity(spark):
    transactions_df = spark.range(400_000).select(
        (F.col("id") % 250_000).alias("client_id"),
        F.date_from_unix_date(F.floor(F.col("id") / 100_000)).alias("transaction_date"),
        F.lit("Lowland").alias("destination_country"),
    )
    estimates = sorted(
        reports.active_clients(
            transactions_df, create_typed_df(spark, COUNTRY_RATINGS, RATINGS)
        ).collect()
    )
    assert [row.clients_90_days for row in estimates] == pytest.approx(
        [1e5, 2e5, 2.5e5, 2.5e5], rel=0.04
    )


def test_active_client_estimates_ignore_duplicates_and_row_order(spark, samples):
    inputs = Inputs(spark, samples / "sf0.01")
    transactions_df = inputs.read(TRANSACTIONS)
    ratings_df = inputs.read(COUNTRY_RATINGS)
    baseline, with_duplicates = (
        sorted(
            reports.active_clients(df, ratings_df, precision=4)
            .drop("day_rows")
            .collect()
        )
        for df in (
            transactions_df,
            transactions_df.union(transactions_df).repartition(5),
        )
    )
    assert baseline == with_duplicates
