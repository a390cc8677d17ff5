"""Templates for license detection: full texts, openings, headers, names and SPDX tags."""

import re
from importlib.resources import files
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class Template(NamedTuple):
    """A license template of kind ``text``, ``opening``, ``header``, ``name`` or ``tag``.

    Words in ``<angle brackets>`` are replaceable, words in ``[square brackets]`` are optional, and
    all others are fixed. For an opening, ``sections`` holds the full license text: first everything
    up to the end of the terms, then any optional appendices. A tag has no license of its own; the
    license comes from the SPDX expression that follows it.
    """

    license: str
    kind: str
    wording: str
    sections: tuple[str, ...] = ()


# Published license texts and standard headers, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so{condition}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <THE AUTHORS OR COPYRIGHT HOLDERS>
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this
permission notice [(including the next paragraph)] shall be included in all copies or substantial
portions of the Software"""

_ISC = """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <THE AUTHOR> DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL <THE AUTHOR> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: [1.] Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
[2.] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {further_clauses} THIS SOFTWARE IS PROVIDED BY <THE COPYRIGHT HOLDERS AND
CONTRIBUTORS> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL <THE COPYRIGHT HOLDER OR CONTRIBUTORS> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by <the copyright
holder>."""

_BSD_NO_ENDORSEMENT = """Neither the name of <the copyright holder> nor the names of <its> contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use <this
file> except in compliance with the License. You may obtain a copy of the License at
<http>://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, [either] version {version} [of the License, or (at
your option) any later version]."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
<https>://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Opening lines of the long licenses. The full published texts are in ``license_texts``.
_OPENINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": 'The "Artistic License" Preamble The intent of this document',
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002 Copyright",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008 Copyright",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989 Copyright",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
}

# Parts that vary between unmodified copies of a license: placeholders, notes, URLs and addresses.
_VARIABLE = re.compile(
    r"<[^>]+>|\[[^\]]+\]|_{3,}|19yy|19xx|https?://\S+|51 Franklin[^U]+USA"
)
_APPENDIX = re.compile(
    r"(?m)^(?= *(?:END OF TERMS|(?:APPENDIX: |Appendix: |ADDENDUM: )?How to |(?i:Exhibit [AB]) -))"
)

# GNU software licenses as (short name, full name, versions).
_GNU_FAMILY = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# Other licenses identified by name and version.
_VERSIONED_LICENSES = (
    ("Apache", "Apache License", ("2.0",)),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
)

# Creative Commons license names, keyed by code.
_CREATIVE_COMMONS_FAMILY = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _load_license_sections(spdx_id: str) -> tuple[str, ...]:
    """Load a license, mark variable parts as optional or replaceable, and split at appendices."""
    raw_text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    template_text = _VARIABLE.sub(
        lambda match: f"<>[{match[0].strip('<>[]')}]", raw_text
    )
    return tuple(_APPENDIX.split(template_text))


def _build_standard_templates() -> tuple[Template, ...]:
    templates = [
        Template("MIT", "text", _MIT.format(condition=_MIT_CONDITION)),
        Template("MIT", "name", "MIT License"),
        Template("MIT-0", "text", _MIT.format(condition="")),
        Template("ISC", "text", _ISC),
        Template("ISC", "name", "ISC License"),
        Template("Apache-2.0", "header", _APACHE),
        Template("MPL-2.0", "header", _MOZILLA),
        Template("Unlicense", "header", _UNLICENSE),
        Template("CC0-1.0", "name", "CC0 1.0"),
        *(
            Template(spdx_id, "opening", title, _load_license_sections(spdx_id))
            for spdx_id, title in _OPENINGS.items()
        ),
    ]
    bsd_variants = (
        "",
        f"[3.] {_BSD_NO_ENDORSEMENT}",
        f"[3.] {_BSD_ADVERTISING} [4.] {_BSD_NO_ENDORSEMENT}",
    )
    for count, extra_clauses in enumerate(bsd_variants, 2):
        templates.append(
            Template(
                f"BSD-{count}-Clause",
                "text",
                _BSD.format(further_clauses=extra_clauses),
            )
        )
        templates.append(
            Template(f"BSD-{count}-Clause", "name", f"BSD {count}-Clause License")
        )
    for prefix, name, versions in _GNU_FAMILY:
        for version in versions:
            spdx_id = f"{prefix}-{float(version)}"
            templates.append(
                Template(spdx_id, "header", _GNU.format(name=name, version=version))
            )
            aliases = (
                f"{name}, version {version}",
                f"{name} v{float(version)}",
                f"{prefix}v{version}",
            )
            templates.extend(Template(spdx_id, "name", alias) for alias in aliases)
    for prefix, name, versions in _VERSIONED_LICENSES:
        for version in versions:
            templates.append(
                Template(
                    f"{prefix}-{version}", "name", f"{name} [Version] [v] {version}"
                )
            )
    for code, name in _CREATIVE_COMMONS_FAMILY.items():
        for version in ("3.0", "4.0"):
            aliases = f"CC {code} {version}", f"Creative Commons {name} {version}"
            templates.extend(
                Template(f"CC-{code}-{version}", "name", alias) for alias in aliases
            )
    templates.append(Template("", "tag", "SPDX-License-Identifier"))
    return (*templates, Template(ALL_RIGHTS_RESERVED, "name", "All rights reserved"))


TEMPLATES = _build_standard_templates()

# Every template contains one of these keywords (case-insensitive) at least every 300 characters.
LICENSE_KEYWORD_PATTERN = (
    "licen[sc]|copyright|permission|redistribut|warrant|liab[li]|damage|rights|domain|commons|gpl"
    "|cc.?by|cc0"
)
