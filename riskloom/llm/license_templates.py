"""Default notice templates for license scanning.

A template pairs an SPDX identifier with commonly used text: a short notice, a standard header, or an
identifying passage from the full license. Braces mark the required phrases that distinguish a license
from similar ones, such as its name and version. A license can have any number of templates.
"""

# Creative Commons license abbreviations and full names, and the versions in use.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# GNU license names and versions as they appear in notices.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

_OTHER_TEMPLATES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, {with or without modification, are permitted} "
        "provided that the following conditions are met",
    ),
    ("CC0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    ("MIT", "Licensed under the {MIT License}"),
    ("MIT", "Released under the {MIT License}"),
    (
        "MIT",
        "Permission is hereby granted, {free of charge, to any person} obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the {public domain}",
    ),
]

# Additional identifiers recognized in SPDX-License-Identifier lines.
_SPDX_IDS = (
    "0BSD Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-2.0 ISC MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()


def _build_default_templates() -> tuple[tuple[str, str], ...]:
    family_templates = []
    for short_name, full_name in _CC_LICENSES.items():
        for version, jurisdiction in _CC_VERSIONS.items():
            name = f"{full_name if version == '4.0' else full_name.replace('NoDerivatives', 'NoDerivs')} {version}"
            family_templates += [
                (
                    f"CC-{short_name}-{version}",
                    f"Licensed under {{CC {short_name} {version}}}",
                ),
                (
                    f"CC-{short_name}-{version}",
                    f"licensed under a {{Creative Commons {name}}} {jurisdiction} License",
                ),
            ]
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        family_templates += [
            (spdx_id, f"licensed under the {{{name}, version {version}}}"),
            (
                spdx_id,
                f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the "
                f"Free Software Foundation, either {{version {version} of}} the License",
            ),
        ]
    spdx_ids = sorted({*_SPDX_IDS, *dict(family_templates)})
    return (
        *family_templates,
        *_OTHER_TEMPLATES,
        *((name, f"SPDX-License-{{Identifier: {name}}}") for name in spdx_ids),
    )


DEFAULT_TEMPLATES = _build_default_templates()
