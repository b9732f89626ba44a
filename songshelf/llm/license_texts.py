"""Templates for common license notices and texts, using their official wording.

Braces mark required words that distinguish a license from similar ones. A match must contain all of them, and
words within one pair of braces must be adjacent.
"""

from itertools import permutations
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a ``license``, with a ``category`` indicating how restrictive the license is."""

    license: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

_BSD_TEXT = """{Redistribution} and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_UNLICENSE = LicenseTemplate(
    "Unlicense",
    "public_domain",
    "This is free and {unencumbered} software released into the {public domain}.",
)

_TEXT_TEMPLATES = (
    LicenseTemplate(
        "MIT",
        "permissive",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TEXT),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        _BSD_TEXT
        + """ Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or
        promote products derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.",
    ),
    _UNLICENSE,
    LicenseTemplate("All-Rights-Reserved", "reserved", "{All rights reserved}."),
)

# Licenses that are usually referenced by name only, following one of these prefixes.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
_NAME_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "the {MIT License}"),
    LicenseTemplate("ISC", "permissive", "the {ISC License}"),
    LicenseTemplate("BSD-2-Clause", "permissive", "the {BSD 2}-Clause License"),
    LicenseTemplate("BSD-3-Clause", "permissive", "the {BSD 3}-Clause License"),
    LicenseTemplate("Apache-2.0", "permissive", "the {Apache} License, Version {2}.0"),
    LicenseTemplate("MPL-2.0", "copyleft", "the {Mozilla} Public License {2}.0"),
    LicenseTemplate("CC0-1.0", "public_domain", "{CC0} 1.0"),
)

# Creative Commons license elements, the category of each combination, and versions. Plain attribution (BY)
# matches only with a version number, which confirms that no other element follows.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0", "")
_CC_TEMPLATES = tuple(
    LicenseTemplate(
        f"CC-{code}-{version}".rstrip("-"), category, f"{{{name} {version}}}"
    )
    for code, category in _CC_CATEGORIES.items()
    for elements in (("BY", *rest) for rest in permutations(code.split("-")[1:]))
    for prefix in ("CC", "Creative Commons")
    for name in (
        " ".join([prefix, *elements]),
        " ".join([prefix, *map(_CC_ELEMENTS.get, elements)]),
    )
    for version in _CC_VERSIONS
    if version or code != "BY"
)

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "{GNU} General Public License", "{2}"),
    ("GPL-3.0", "{GNU} General Public License", "{3}"),
    ("LGPL-2.1", "{GNU Lesser} General Public License", "{2.1}"),
    ("LGPL-3.0", "{GNU Lesser} General Public License", "{3}"),
    ("AGPL-3.0", "{GNU Affero} General Public License", "{3}"),
)
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""
_GNU_NAME_TEMPLATES = tuple(
    LicenseTemplate(license_id, "copyleft", f"the {name}, version {version}")
    for license_id, name, version in _GNU_LICENSES
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(license_id, "copyleft", _GNU_NOTICE.format(name, version))
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        template._replace(text=f"{prefix} {template.text}")
        for template in (*_NAME_TEMPLATES, *_GNU_NAME_TEMPLATES)
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        template._replace(text=f"{{SPDX-License-Identifier}}: {{{template.license}}}")
        for template in (*_NAME_TEMPLATES, _UNLICENSE)
    ),
    *(
        LicenseTemplate(license_id, "copyleft", f"{{{license_id}}}")
        for license_id, _, _ in _GNU_LICENSES
    ),
    *_CC_TEMPLATES,
)
