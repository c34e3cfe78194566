"""Templates for common licenses and license notices, in markup based on the SPDX matching guidelines.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text. ``<<var;...>>`` marks replaceable text:
``words=min-max`` matches any words within that count range, and ``oneOf`` lists pipe-separated alternatives.
"""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f"<<var;oneOf={'|'.join(alternatives)}>>"


HOLDER = "<<var;name=holder;words=1-12>>"
UNDER = (
    f"{_one_of('licensed', 'released', 'distributed', 'published', 'available')} under"
)
UNDER_THE = f"{UNDER} {_optional('the terms of')} {_optional(_one_of('the', 'a'))}"
LICENSE = _one_of("license", "licence")

# SPDX_LABELS are used directly as SPDX identifiers; CC_LABELS need a version suffix.
SPDX_LABELS = """
mit isc bsd-2-clause bsd-3-clause apache-2.0 mpl-2.0 gpl-2.0 gpl-3.0 lgpl-2.1 lgpl-3.0 agpl-3.0 cc0 unlicense
""".split()
CC_LABELS = ("cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=work;words=1-8>>
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be included
in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {HOLDER} BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BULLET = "<<var;name=bullet;words=0-1>>"
BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = f"""
{BULLET} Neither the name of {HOLDER} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {HOLDER}
BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_NOTICE = f"""
{UNDER_THE} Apache {_optional(LICENSE)}, {_one_of("Version 2.0", "v2.0", "2.0")}
{_optional('(the "License"); you may not use this file except in compliance with the License.')}
"""

# Long licenses are matched by their opening text, from the title through the first sentence of their terms.
APACHE_TERMS = f"""
Apache License, Version 2.0, January 2004 <<var;name=address;words=0-8>>
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION {BULLET} Definitions. "License" shall mean the terms and
conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.
"""

MOZILLA_TERMS = f"""
Mozilla Public License Version 2.0 {BULLET} Definitions {_optional("1.1.")} "Contributor" means each individual or legal
entity that creates, contributes to the creation of, or owns Covered Software.
"""

GPL_2_OPENING = "Preamble The licenses for most software are designed to take away your freedom to share and change it."
GPL_3_OPENING = "General Public License is a free, copyleft license for software and other kinds of works"
LGPL_2_NOTE = """
[This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library Public
License, version 2, hence the version number 2.1.]
"""
LGPL_3_OPENING = """
This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU
General Public License, supplemented by the additional permissions listed below.
"""

MOZILLA_NOTICE = f"""
This Source Code Form is subject to the terms of the Mozilla Public License, {_one_of("v.", "version")} 2.0.
"""


def _gnu_notice_template(name: str, version: str) -> str:
    publisher = _optional("as published by the Free Software Foundation")
    version_pattern = _optional("either") + _one_of(f"version {version}", f"v{version}")
    return f"under {_optional('the terms of')} the GNU {name} Public {LICENSE} {publisher} {version_pattern}"


def _gnu_terms_template(name: str, version: str, opening: str) -> str:
    return f"""
GNU {name} PUBLIC LICENSE Version {version} {_optional("Copyright <<var;name=publisher;words=1-25>>")}
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.
{opening}
"""


def _spdx_tag_template(*identifiers: str) -> str:
    """Build an SPDX tag template matching any of the identifiers, alone or as an expression's second operand."""
    first_operand = _optional("<<var;name=operand;words=1-6>>" + _one_of("OR", "AND"))
    return f"SPDX-License-Identifier: {first_operand} {_one_of(*identifiers)}"


def _creative_commons_notice_template(*terms: str) -> str:
    full_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "SA": "ShareAlike",
        "ND": "NoDerivatives",
    }
    name = _one_of(
        "CC " + "-".join(terms),
        "Creative Commons " + "-".join(full_names[term] for term in terms),
    )
    return f"{UNDER_THE} {name} {_one_of(*CC_VERSIONS, 'license', 'licence')}"


# (label, template) pairs. A license may have separate templates for its terms, short notice and SPDX tag.
TEMPLATES = (
    ("mit", MIT),
    ("mit", f"{UNDER_THE} MIT {LICENSE}"),
    ("isc", ISC),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("apache-2.0", APACHE_NOTICE),
    ("mpl-2.0", MOZILLA_NOTICE),
    ("gpl-2.0", _gnu_notice_template("General", "2")),
    ("gpl-3.0", _gnu_notice_template("General", "3")),
    ("lgpl-2.1", _gnu_notice_template("Lesser General", "2.1")),
    ("lgpl-3.0", _gnu_notice_template("Lesser General", "3")),
    ("agpl-3.0", _gnu_notice_template("Affero General", "3")),
    ("apache-2.0", APACHE_TERMS),
    ("mpl-2.0", MOZILLA_TERMS),
    ("gpl-2.0", _gnu_terms_template("GENERAL", "2, June 1991", GPL_2_OPENING)),
    (
        "gpl-3.0",
        _gnu_terms_template(
            "GENERAL", "3, 29 June 2007", f"Preamble The GNU {GPL_3_OPENING}"
        ),
    ),
    (
        "lgpl-2.1",
        _gnu_terms_template(
            "LESSER GENERAL",
            "2.1, February 1999",
            _optional(LGPL_2_NOTE) + GPL_2_OPENING,
        ),
    ),
    (
        "lgpl-3.0",
        _gnu_terms_template("LESSER GENERAL", "3, 29 June 2007", LGPL_3_OPENING),
    ),
    (
        "agpl-3.0",
        _gnu_terms_template(
            "AFFERO GENERAL",
            "3, 19 November 2007",
            f"Preamble The GNU Affero {GPL_3_OPENING}",
        ),
    ),
    *((label, _spdx_tag_template(label)) for label in SPDX_LABELS),
    *(
        (label, _spdx_tag_template(*(f"{label}-{version}" for version in CC_VERSIONS)))
        for label in CC_LABELS
    ),
    ("cc-by", _creative_commons_notice_template("BY")),
    ("cc-by-sa", _creative_commons_notice_template("BY", "SA")),
    ("cc-by-nd", _creative_commons_notice_template("BY", "ND")),
    ("cc-by-nc", _creative_commons_notice_template("BY", "NC")),
    ("cc-by-nc-sa", _creative_commons_notice_template("BY", "NC", "SA")),
    ("cc-by-nc-nd", _creative_commons_notice_template("BY", "NC", "ND")),
    ("cc0", f"{UNDER_THE} {_optional('Creative Commons')} CC0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", f"{_optional(f'Copyright {HOLDER}')} All rights reserved."),
)

# Maps phrases that only mention a license family to that family's label.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
