"""Notice templates for common public licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and its notice text. Square brackets mark key phrases, which must match exactly."""

    label: str
    text: str


# Standard wording of each license's notice or opening grant.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    LicenseTemplate("cc-by", "licensed under a [Creative Commons Attribution] License"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate(
        "epl", "made available under the terms of the [Eclipse Public License]"
    ),
    LicenseTemplate("gfdl", "under the terms of the [GNU Free Documentation License]"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate("mit", "Released under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
