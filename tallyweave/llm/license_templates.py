"""Default license templates, used unless the caller supplies its own.

Long licenses are stored verbatim in ``license_texts``, named by SPDX identifier.
They are reference data for matching only; none of them applies to this library.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
PUBLIC_DOMAIN = "public domain"
RESTRICTED = "restricted"

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class Template:
    """A license text to match. ``form`` indicates whether it is the full text, a grant, header, notice or tag.

    Two fields disambiguate similar templates. A match must contain all ``required`` words. It is rejected if any
    comma-separated ``excluded`` phrase occurs in or next to it, unless the template also contains that phrase.
    """

    license: str
    category: str
    text: str
    required: str = ""
    excluded: str = ""
    form: str = "text"


# Common prefixes of one-line notices, and the phrases that negate them.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_NEGATION_PHRASES = "not licensed, not released, not distributed"

# Creative Commons license terms and their spelling variants.
_CC_TERMS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": (
        "NoDerivatives",
        "NoDerivs",
        "No Derivatives",
        "No Derivs",
        "No Derivative Works",
    ),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_LICENSES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_VERSIONS = {
    "4.0": "International",
    "3.0": "Unported",
    "2.5": "Generic",
    "2.0": "Generic",
    "": "",
}

# Added restrictions that disqualify a modified free license from matching the original.
_RESTRICTION_PHRASES = "noncommercial, non commercial, not for commercial, no commercial, commercially, nuclear facility"

# Common notices that prohibit commercial use without naming a license, as (text, required words).
_NON_COMMERCIAL_NOTICES = (
    ("for non-commercial use only", "non commercial use"),
    ("for noncommercial use only", "noncommercial use"),
    ("for non-commercial purposes only", "non commercial purposes"),
    ("for noncommercial purposes only", "noncommercial purposes"),
    ("not for commercial use", "not for commercial"),
    ("may not be used for commercial purposes", "not commercial"),
    ("may not be used commercially", "not used commercially"),
    ("commercial use is prohibited", "commercial use prohibited"),
    ("no commercial use", "no commercial use"),
)

# (SPDX identifier, category, name used in notices, required words)
_NAMED_LICENSES = (
    ("MIT", PERMISSIVE, "the MIT License", "mit"),
    ("MIT-0", PERMISSIVE, "the MIT No Attribution License", "mit no attribution"),
    ("ISC", PERMISSIVE, "the ISC License", "isc"),
    ("0BSD", PERMISSIVE, "the BSD Zero Clause License", "bsd zero"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License", "bsd 3"),
    ("BSD-4-Clause", PERMISSIVE, "the BSD 4-Clause License", "bsd 4"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", "apache 2"),
    ("MPL-1.1", COPYLEFT, "the Mozilla Public License, version 1.1", "mozilla 1"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, version 2.0", "mozilla 2"),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0", "cc0"),
    ("Unlicense", PUBLIC_DOMAIN, "the Unlicense", "unlicense"),
)

# GNU licenses, as (SPDX identifier without its suffix, words before "Public License", version).
_GNU_LICENSES = (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_OR_LATER_SUFFIXES = (" or later", " or any later version")

# Licenses stored in ``license_texts``, by category.
_LONG_LICENSES = {
    PERMISSIVE: "Apache-2.0 Artistic-1.0-Perl",
    PUBLIC_DOMAIN: "CC0-1.0",
    COPYLEFT: """GFDL-1.2-only GFDL-1.3-only GPL-1.0-only GPL-2.0-only GPL-3.0-only
        LGPL-2.0-only LGPL-2.1-only LGPL-3.0-only MPL-1.1 MPL-2.0""",
}

# Verbatim paragraphs of the short licenses and standard headers.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions: The above copyright
notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_JSON_CONDITION = "The Software shall be used for Good, not Evil."
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization.
"""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain.
"""
_UNLICENSE_BODY = """
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that
recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the
software to the public domain. We make this dedication for the benefit of the public at large and to the detriment
of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law.
""" + _MIT_DISCLAIMER.replace(" OR\nCOPYRIGHT HOLDERS", "")
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name}
"""
_GNU_VERSION = {
    "only": "version {version} as published by the Free Software Foundation.",
    "or-later": """as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.""",
}
_GNU_DISCLAIMER = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program.
"""


def _build_short_license_templates() -> Iterator[Template]:
    """Yield full-text and grant-only templates for the short licenses, since files often quote only the grant."""
    bsd_3_clause_grant = f"{_BSD_GRANT}3. {_BSD_ENDORSEMENT}"
    bsd_4_clause_grant = f"{_BSD_GRANT}3. {_BSD_ADVERTISING}4. {_BSD_ENDORSEMENT}"
    for spdx_id, category, grant, body, required in (
        ("MIT", PERMISSIVE, _MIT_GRANT + _MIT_CONDITION, _MIT_DISCLAIMER, "notice"),
        ("MIT-0", PERMISSIVE, None, _MIT_GRANT + _MIT_DISCLAIMER, ""),
        (
            "JSON",
            RESTRICTED,
            _MIT_GRANT + _MIT_CONDITION + _JSON_CONDITION,
            _MIT_DISCLAIMER,
            "evil",
        ),
        ("ISC", PERMISSIVE, _ISC_GRANT + _ISC_CONDITION, _ISC_DISCLAIMER, "notice"),
        ("0BSD", PERMISSIVE, None, _ISC_GRANT + _ISC_DISCLAIMER, ""),
        ("BSD-2-Clause", PERMISSIVE, _BSD_GRANT, _BSD_DISCLAIMER, ""),
        ("BSD-3-Clause", PERMISSIVE, bsd_3_clause_grant, _BSD_DISCLAIMER, "endorse"),
        (
            "BSD-4-Clause",
            PERMISSIVE,
            bsd_4_clause_grant,
            _BSD_DISCLAIMER,
            "advertising endorse",
        ),
        ("Unlicense", PUBLIC_DOMAIN, _UNLICENSE_GRANT, _UNLICENSE_BODY, "unencumbered"),
    ):
        yield Template(
            spdx_id, category, (grant or "") + body, required, _RESTRICTION_PHRASES
        )
        if grant:
            yield Template(
                spdx_id, category, grant, required, _RESTRICTION_PHRASES, "grant"
            )


def _build_long_license_templates() -> Iterator[Template]:
    # The AGPL is nearly identical to the GPL apart from one section, so exclude that section's heading.
    excluded = f"{_RESTRICTION_PHRASES}, remote network interaction"
    for category, spdx_ids in _LONG_LICENSES.items():
        for spdx_id in spdx_ids.split():
            text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
                "utf-8"
            )
            yield Template(spdx_id, category, text, excluded=excluded)
    yield Template(
        "Apache-2.0",
        PERMISSIVE,
        _APACHE_HEADER,
        "apache",
        _RESTRICTION_PHRASES,
        "header",
    )
    yield Template(
        "MPL-2.0", COPYLEFT, _MPL_HEADER, "mozilla", _RESTRICTION_PHRASES, "header"
    )
    title = "GNU Affero General Public License, Version 3, 19 November 2007"
    yield Template("AGPL-3.0-only", COPYLEFT, title, "affero 3", form="notice")


def _build_notice_templates(
    spdx_id: str, category: str, name: str, required: str, excluded: str
) -> Iterator[Template]:
    for prefix in _NOTICE_PREFIXES:
        yield Template(
            spdx_id,
            category,
            f"{prefix} {name}.",
            required,
            f"{excluded}, {_NEGATION_PHRASES}",
            "notice",
        )


def _build_spdx_tag_template(spdx_id: str, category: str, excluded: str) -> Template:
    # Legacy SPDX tags omit the "-only" suffix.
    required = f"SPDX {spdx_id.removesuffix('-only')}"
    return Template(
        spdx_id,
        category,
        f"SPDX-License-Identifier: {spdx_id}",
        required,
        excluded,
        "tag",
    )


def _build_named_license_templates() -> Iterator[Template]:
    for spdx_id, category, name, required in _NAMED_LICENSES:
        yield from _build_notice_templates(
            spdx_id, category, name, required, _RESTRICTION_PHRASES
        )
        yield _build_spdx_tag_template(spdx_id, category, _RESTRICTION_PHRASES)


def _build_gnu_templates() -> Iterator[Template]:
    for (base_id, variant, version), id_suffix in product(_GNU_LICENSES, _GNU_VERSION):
        spdx_id = f"{base_id}-{id_suffix}"
        name = f"GNU {variant} Public License"
        acronym = base_id.partition("-")[0]
        excluded = f"{_RESTRICTION_PHRASES}, later, affero" + (
            "" if acronym == "LGPL" else ", lesser, library general"
        )
        grant = _GNU_GRANT + _GNU_VERSION[id_suffix]
        required = f"{variant} {version} {id_suffix.removeprefix('only')}"
        for form, text in (("header", grant + _GNU_DISCLAIMER), ("grant", grant)):
            yield Template(
                spdx_id,
                COPYLEFT,
                text.format(name=name, version=version),
                required,
                excluded,
                form,
            )
        yield _build_spdx_tag_template(spdx_id, COPYLEFT, excluded)
        for suffix in [""] if id_suffix == "only" else _OR_LATER_SUFFIXES:
            full_name = f"the {name}, version {version}{suffix}"
            short_name = f"{acronym}v{version}{suffix}"
            yield from _build_notice_templates(
                spdx_id, COPYLEFT, full_name, f"{variant} {version}{suffix}", excluded
            )
            yield from _build_notice_templates(
                spdx_id, COPYLEFT, f"the {short_name}", short_name, excluded
            )


def _build_cc_templates() -> Iterator[Template]:
    """Yield Creative Commons templates. Unversioned notices get an unversioned identifier."""
    for (terms, category), (version, scope) in product(
        _CC_LICENSES.items(), _CC_VERSIONS.items()
    ):
        spdx_id = f"CC-{terms}-{version}".rstrip("-")
        short_name = f"CC {terms} {version}".rstrip()
        other_terms = (term for term in _CC_TERMS if term not in terms)
        excluded = ", ".join(
            spelling for term in other_terms for spelling in (term, *_CC_TERMS[term])
        )
        yield from _build_notice_templates(
            spdx_id, category, short_name, short_name, excluded
        )
        if short_name != "CC BY":
            yield Template(
                spdx_id,
                category,
                short_name,
                short_name,
                f"{excluded}, {_NEGATION_PHRASES}",
                "tag",
            )
        if version:
            url = f"creativecommons.org/licenses/{terms.lower()}/{version}"
            yield Template(spdx_id, category, url, url, excluded, "tag")
            yield _build_spdx_tag_template(spdx_id, category, excluded)
        for spellings in product(*(_CC_TERMS[term] for term in terms.split("-"))):
            name = f"Commons {'-'.join(spellings)} {version}"
            text = " ".join(f"Creative {name} {scope} License".split())
            yield Template(spdx_id, category, text, name, excluded, "notice")


def _build_restriction_templates() -> Iterator[Template]:
    yield Template(
        ALL_RIGHTS_RESERVED,
        RESTRICTED,
        "All rights reserved.",
        "reserved",
        form="notice",
    )
    yield Template(
        "LicenseRef-Proprietary",
        RESTRICTED,
        "Proprietary and confidential.",
        form="notice",
    )
    yield Template(
        "LicenseRef-Commons-Clause",
        RESTRICTED,
        "Commons Clause License Condition",
        "clause",
        form="notice",
    )
    dual_use_phrases = "commercial and non, commercial or non, and noncommercial, or noncommercial, and commercial"
    for text, required in _NON_COMMERCIAL_NOTICES:
        yield Template(
            "LicenseRef-Non-Commercial",
            RESTRICTED,
            text,
            required,
            dual_use_phrases,
            "notice",
        )


_TEMPLATE_BUILDERS = (
    _build_short_license_templates,
    _build_long_license_templates,
    _build_named_license_templates,
    _build_gnu_templates,
    _build_cc_templates,
    _build_restriction_templates,
)

TEMPLATES = tuple(
    dict.fromkeys(template for builder in _TEMPLATE_BUILDERS for template in builder())
)
