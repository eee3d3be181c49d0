"""Catalogue of known licences as `(licence, terms, text, partial)` rows, using SPDX identifiers."""

import json
from collections.abc import Iterator
from importlib import resources
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    explode,
    from_json,
    inline,
    lit,
    regexp_replace,
    try_element_at,
)

# Licence categories by their conditions on reuse, ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "unrated",
    "reserved",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, UNRATED, RESERVED = LICENCE_CATEGORIES

# SPDX identifier -> (category, names used in notices, version).
_LICENCES = {
    "MIT": (PERMISSIVE, ["MIT"], None),
    "ISC": (PERMISSIVE, ["ISC"], None),
    "0BSD": (PERMISSIVE, ["BSD Zero Clause"], None),
    "BSD-2-Clause": (PERMISSIVE, ["2-Clause BSD", "Simplified BSD"], None),
    "BSD-3-Clause": (PERMISSIVE, ["3-Clause BSD", "New BSD"], None),
    "Zlib": (PERMISSIVE, ["zlib"], None),
    "Apache-2.0": (PERMISSIVE, ["Apache"], "2.0"),
    "BSL-1.0": (PERMISSIVE, ["Boost Software"], "1.0"),
    "MPL-2.0": (COPYLEFT, ["Mozilla Public", "MPL"], "2.0"),
    "EPL-2.0": (COPYLEFT, ["Eclipse Public", "EPL"], "2.0"),
    "GPL-2.0": (COPYLEFT, ["GNU General Public", "GNU GPL", "GPL"], "2.0"),
    "GPL-3.0": (COPYLEFT, ["GNU General Public", "GNU GPL", "GPL"], "3.0"),
    "LGPL-2.1": (COPYLEFT, ["GNU Lesser General Public", "LGPL"], "2.1"),
    "LGPL-3.0": (COPYLEFT, ["GNU Lesser General Public", "LGPL"], "3.0"),
    "AGPL-3.0": (COPYLEFT, ["GNU Affero General Public", "AGPL"], "3.0"),
    "GFDL-1.3": (COPYLEFT, ["GNU Free Documentation"], "1.3"),
    "Unlicense": (PUBLIC_DOMAIN, ["Unlicense"], None),
    "CC0-1.0": (PUBLIC_DOMAIN, ["CC0", "CC0 1.0 Universal"], None),
    "CC-BY-4.0": (PERMISSIVE, ["Creative Commons Attribution"], "4.0"),
    "CC-BY-SA-4.0": (COPYLEFT, ["Creative Commons Attribution-ShareAlike"], "4.0"),
    "CC-BY-NC-4.0": (RESTRICTED, ["Creative Commons Attribution-NonCommercial"], "4.0"),
    "CC-BY-ND-4.0": (RESTRICTED, ["Creative Commons Attribution-NoDerivatives"], "4.0"),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        ["Creative Commons Attribution-NonCommercial-ShareAlike"],
        "4.0",
    ),
}

# The prefix before the licence name in a one-sentence notice takes one option from each tuple.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under"),
    ("", "the", "the terms of the"),
)
_TITLE_TEMPLATES = ("", "{0} License", "The {0} License", "The {0} License ({0})")
_SPDX_TAG = "SPDX-License-Identifier:"
_ALL_RIGHTS_RESERVED = "All rights reserved."
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The published texts of short licences, and the standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""
_BOOST_TITLE = "Boost Software License - Version 1.0 - August 17th, 2003"
_BOOST = """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce,
display, distribute, execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to do so, all subject to
the following:

The copyright notices in the Software and this entire statement, including the above license grant,
this restriction and the following disclaimer, must be included in all copies of the Software, in
whole or in part, and all derivative works of the Software, unless such copies or derivative works
are solely in the form of machine-executable object code generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND
NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE
LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_UNLICENSE_LINK = "For more information, please refer to <http://unlicense.org/>"
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue of full licence texts, standard headers, notices and SPDX tags.

    A row is `partial` if its text is only the first paragraph of a licence or a header.
    """

    def create_df(texts: Iterator[tuple[str, str]]) -> DataFrame:
        rows = [
            {"licence": name, "terms": _get_licence_category(name), "text": text}
            for name, text in texts
        ]
        schema = "array<struct<licence:string, terms:string, text:string>>"
        return spark.range(1).select(inline(from_json(lit(json.dumps(rows)), schema)))

    prefixes = [_SPDX_TAG, *map(" ".join, product(*_NOTICE_PARTS))]
    notices_df = create_df(_iter_licence_aliases()).withColumn(
        "lead", explode(lit(prefixes))
    )
    notices_df = notices_df.withColumn("text", concat_ws(" ", "lead", "text")).drop(
        "lead"
    )
    complete_df = create_df(chain(_iter_short_texts(), _iter_long_texts())).unionByName(
        notices_df
    )
    partial_df = create_df(_iter_heading_variants(_get_first_paragraphs())).withColumn(
        "partial", lit(True)
    )
    return complete_df.withColumn("partial", lit(False)).unionByName(partial_df)


def read_licence_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of `<licence>.txt` files, such as the SPDX licence list."""
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    base_licence = regexp_replace(licence, "-(only|or-later)$", "")
    category_map = create_map(
        *(
            lit(item)
            for name in _LICENCES
            for item in (name, _get_licence_category(name))
        )
    )
    category = coalesce(try_element_at(category_map, base_licence), lit(UNRATED))
    return files_df.select(licence, category, "value").toDF("licence", "terms", "text")


def _get_licence_category(licence: str) -> str:
    return _LICENCES[licence][0] if licence in _LICENCES else RESERVED


def _iter_licence_aliases() -> Iterator[tuple[str, str]]:
    """Yield `(licence, alias)` for each name that a notice may use for a licence."""
    for licence, (_, names, version) in _LICENCES.items():
        version_numbers = (
            sorted({version, version.removesuffix(".0")}) if version else []
        )
        versions = [
            f"{prefix} {number}"
            for prefix in ("", "v", "version")
            for number in version_numbers
        ]
        if licence.startswith("CC-"):
            versions.append(f"{version} International")
        aliases = {licence, f"{licence} License"}
        for template in ("{} {}", "{} License {}", "{} {} License"):
            aliases |= {
                template.format(*parts) for parts in product(names, versions or [""])
            }
        yield from ((licence, alias) for alias in sorted(aliases))


def _get_prefix_identifiable_texts() -> list[tuple[str, str]]:
    """Return the texts identifiable by their first paragraph, even in a comment above other text."""
    isc = _ISC.format(condition=_ISC_CONDITION)
    zero_bsd = _ISC.format(condition="")
    return [
        ("MIT", _MIT),
        ("Apache-2.0", _APACHE_HEADER),
        ("ISC", isc),
        ("0BSD", zero_bsd),
    ]


def _get_first_paragraphs() -> list[tuple[str, str]]:
    return [
        (licence, text.split("\n\n")[0])
        for licence, text in _get_prefix_identifiable_texts()
    ]


def _iter_short_texts() -> Iterator[tuple[str, str]]:
    """Yield the full texts of short licences and standard headers."""
    bodies = [
        *_get_prefix_identifiable_texts(),
        ("MPL-2.0", _MOZILLA_HEADER),
        ("Zlib", _ZLIB),
    ]
    bodies += [("BSL-1.0", title + _BOOST) for title in ("", _BOOST_TITLE)]
    bodies += [("Unlicense", _UNLICENSE + link) for link in ("", _UNLICENSE_LINK)]
    for bullets in ("123", "***"):
        third_clause = bullets[2] + _BSD_THIRD_CLAUSE
        bodies.append(("BSD-2-Clause", _BSD.format(*bullets, third_clause="")))
        bodies.append(
            ("BSD-3-Clause", _BSD.format(*bullets, third_clause=third_clause))
        )
    for licence, (_, (name, *_), version) in _LICENCES.items():
        if "GPL" in licence:
            version_number = version.removesuffix(".0")
            for work in ("program", "library"):
                bodies.append(
                    (
                        licence,
                        _GNU_HEADER.format(
                            work=work, name=name, version=version_number
                        ),
                    )
                )
    yield from _iter_heading_variants(bodies)
    yield "LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED


def _iter_long_texts() -> Iterator[tuple[str, str]]:
    """Yield the licences in `licence_texts`, with and without any "how to apply" appendix."""
    for file in (resources.files(__package__) / "licence_texts").iterdir():
        licence = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield licence, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield licence, terms + end_marker


def _iter_heading_variants(bodies: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Yield each text with and without the title and rights notice that often precede it."""
    for licence, body in bodies:
        for title, rights_notice in product(
            _TITLE_TEMPLATES, ("", _ALL_RIGHTS_RESERVED)
        ):
            yield licence, f"{title.format(licence)}\n{rights_notice}\n{body}"
