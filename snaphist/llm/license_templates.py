"""License name and notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template that identifies the license `label`. Braces mark key phrases required for a match."""

    name: str
    label: str
    text: str


NAME_PHRASES = (
    LicenseTemplate("mit name", "mit", "{MIT License}"),
    LicenseTemplate("apache name", "apache", "{Apache License}"),
    LicenseTemplate("gpl name", "gpl", "{General Public License}"),
)

# Opening text of the standard notice for each of these public licenses.
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)
_GNU_PUBLISHER = "as published by the Free Software Foundation"
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file except in "
        "compliance with the License",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        f"{_GNU_GRANT} {{GNU General Public License}} {_GNU_PUBLISHER}",
    ),
    LicenseTemplate(
        "lgpl notice",
        "lgpl",
        f"{_GNU_GRANT} {{GNU Lesser General Public License}} {_GNU_PUBLISHER}",
    ),
    LicenseTemplate(
        "agpl notice",
        "agpl",
        f"{_GNU_GRANT} {{GNU Affero General Public License}} {_GNU_PUBLISHER}",
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} "
        "{is hereby granted}, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the "
        "MPL was not distributed with this file",
    ),
    LicenseTemplate(
        "epl notice",
        "epl",
        "This program and the accompanying materials are made available under the terms of the "
        "{Eclipse Public License}",
    ),
    LicenseTemplate(
        "zlib grant",
        "zlib",
        "{Permission is granted to anyone} to use this software for any purpose, including commercial "
        "applications, and to {alter it and redistribute it freely}",
    ),
    LicenseTemplate(
        "boost notice",
        "bsl-1.0",
        "Distributed under the {Boost Software License}, Version 1.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

# One-line license statements.
STATEMENTS = (
    LicenseTemplate(
        "apache 2 statement", "apache-2.0", "under the {Apache License, Version 2.0}"
    ),
    LicenseTemplate(
        "gpl 2 statement",
        "gpl-2.0",
        "under the GNU {General Public License, version 2}",
    ),
    LicenseTemplate(
        "gpl 3 statement",
        "gpl-3.0",
        "under the GNU {General Public License, version 3}",
    ),
    LicenseTemplate("cc0 statement", "cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by code", "cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by-sa code", "cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-nc code", "cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nd code", "cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate(
        "cc-by name", "cc-by", "{Creative Commons Attribution 4.0} International"
    ),
    LicenseTemplate(
        "cc-by-sa name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate(
        "cc-by-nc name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate("reservation", "all-rights-reserved", "{All rights reserved}"),
)

# SPDX identifiers and their labels.
_SPDX_IDENTIFIERS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "BSD": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2.0",
}
SPDX_TAGS = tuple(
    LicenseTemplate(f"{label} tag", label, f"{{SPDX-License-Identifier: {identifier}}}")
    for identifier, label in _SPDX_IDENTIFIERS.items()
)

TEMPLATES = NAME_PHRASES + NOTICES + STATEMENTS + SPDX_TAGS
