"""Licence notice templates for the scanner. Braces mark the key phrases required for a match."""

from collections.abc import Iterator
from itertools import product

# Licence family names. Each is reported wherever its words appear consecutively.
FAMILY_NAMES = (
    ("gpl", "{GNU General Public License}"),
    ("apache", "{Apache License}"),
    ("cc-by", "{CC BY}"),
    ("mit", "{MIT License}"),
)

# Excerpts from the licence texts and their recommended notices.
_NOTICE_TEMPLATES = (
    ("all-rights-reserved", "{All rights reserved}"),
    ("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    ("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    (
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by "
        "the Free Software Foundation; either {version 2} of the License",
    ),
    (
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by "
        "the Free Software Foundation, either {version 3} of the License",
    ),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    ("agpl", "under the terms of the {GNU Affero General Public License}"),
    ("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    ("epl", "made available under the terms of the {Eclipse Public License}"),
    (
        "gfdl",
        "copy, distribute and/or modify this document under the terms of the {GNU Free Documentation License}",
    ),
    (
        "bsd-3-clause",
        "may be used to {endorse or promote products derived from this software} without specific prior",
    ),
    ("zlib", "The {origin of this software must not be misrepresented}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), {to deal in the Software without restriction}',
    ),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted",
    ),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    ("cc0", "{CC0 1.0} Universal"),
)

# Full names and published versions of additional licences.
_NAMES_AND_VERSIONS = (
    ("agpl", "GNU Affero General Public License", ("3",)),
    ("artistic", "Artistic License", ("1.0", "2.0")),
    ("bsl", "Boost Software License", ("1.0",)),
    ("busl", "Business Source License", ("1.1",)),
    ("cddl", "Common Development and Distribution License", ("1.0", "1.1")),
    ("epl", "Eclipse Public License", ("1.0", "2.0")),
    ("eupl", "European Union Public Licence", ("1.1", "1.2")),
    ("gfdl", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("mpl", "Mozilla Public License", ("1.1", "2.0")),
    ("odbl", "Open Database License", ("1.0",)),
    ("ofl", "SIL Open Font License", ("1.1",)),
    ("sspl", "Server Side Public License", ("1",)),
)

# Common SPDX identifiers. The GNU identifiers also match with an -only or -or-later suffix.
_SPDX_IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1
    CC0-1.0 CDDL-1.0 CDDL-1.1 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0
    ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-1.1 MPL-2.0 MS-PL ODbL-1.0 OFL-1.1 SSPL-1.0 Unlicense WTFPL Zlib
""".split()

# Creative Commons abbreviations, full names (NoDerivs before version 4) and versions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"),
    ("BY-SA", "Attribution-ShareAlike"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_license_names() -> Iterator[tuple[str, str]]:
    """Yield `(label, name)` for each variant of a licence name, with and without a version."""
    for identifier in _SPDX_IDENTIFIERS:
        yield identifier.lower(), f"SPDX-License-Identifier: {identifier}"
    for family, name, versions in _NAMES_AND_VERSIONS:
        yield family, name
        for version, prefix in product(versions, ("", "v", "v. ", "version ")):
            yield f"{family}-{float(version)}", f"{name} {prefix}{version}"
    for terms, full_name in _CREATIVE_COMMONS:
        label = f"cc-{terms.lower()}"
        for name in (
            f"CC {terms}",
            f"Creative Commons {full_name}",
            f"creativecommons.org/licenses/{terms}",
        ):
            yield label, name
            yield from (
                (f"{label}-{version}", f"{name} {version}")
                for version in _CREATIVE_COMMONS_VERSIONS
            )


_NAME_TEMPLATES = dict.fromkeys(
    (label, f"{{{name}}}") for label, name in _generate_license_names()
)
NOTICES = _NOTICE_TEMPLATES + tuple(
    notice for notice in _NAME_TEMPLATES if notice not in FAMILY_NAMES
)
