"""Text templates for detecting common licences, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.literals import collection_literal

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in short notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}
NOTICE_FORMATS = [
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
]

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any
    direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
    procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however
    caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the possibility of such
    damage."""

# Verbatim licence text: the full text of short licences, and the standard header or title of long ones.
LICENSE_TEXTS = {
    "AGPL-3.0": [
        _GNU_HEADER.format("program", "Affero General", "3"),
        "GNU Affero General Public License, Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"],
    "GPL-1.0": [
        _GNU_HEADER.format("program", "General", "1"),
        "GNU General Public License, Version 1, February 1989",
    ],
    "GPL-2.0": [
        _GNU_HEADER.format("program", "General", "2"),
        "GNU General Public License, Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER.format("program", "General", "3"),
        "GNU General Public License, Version 3, 29 June 2007",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    ],
    "LGPL-2.0": [
        _GNU_HEADER.format("library", "Library General", "2"),
        "GNU Library General Public License, Version 2, June 1991",
    ],
    "LGPL-2.1": [
        _GNU_HEADER.format("library", "Lesser General", "2.1"),
        "GNU Lesser General Public License, Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format("library", "Lesser General", "3"),
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:"""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``license, text`` rows for every licence text, every name in each notice format, and every SPDX tag."""
    templates = [
        *[
            (spdx_id, text)
            for spdx_id, texts in LICENSE_TEXTS.items()
            for text in texts
        ],
        *[
            (spdx_id, fmt.format(name))
            for spdx_id, names in LICENSE_NAMES.items()
            for name in names
            for fmt in NOTICE_FORMATS
        ],
        *[
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in LICENSE_NAMES
        ],
    ]
    rows = [{"license": spdx_id, "text": text} for spdx_id, text in templates]
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            collection_literal(rows, "array<struct<license: string, text: string>>")
        )
    )
