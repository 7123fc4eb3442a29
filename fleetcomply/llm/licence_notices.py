"""The notices by which licences are declared, in their usual wordings, and full licence texts.

A notice is found by its likeness to a template, so versions and variants that differ in a word
or two each need their own: the nearest template must carry the right name. Full texts stand in
``licence_texts``, one file for each licence identifier.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

TEXTS = Path(__file__).with_name("licence_texts")

#: Sentences around a name. Others are near enough to one of these, or hold it.
WORDINGS = ["Licensed under {}", "Released under {}", "Distributed under the terms of {}",
            "This work is licensed under {}"]

#: Licences without versions, or with one: how they are called in a sentence.
NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "the MIT/X11 License", "the Expat License", "MIT License"],
    "MIT-0": ["the MIT No Attribution License", "the MIT-0 License"],
    "ISC": ["the ISC License", "ISC License"],
    "BSD": ["the BSD License", "a BSD-style License", "BSD License"],
    "0BSD": ["the BSD Zero Clause License", "the Zero-Clause BSD License", "the 0BSD License"],
    "Zlib": ["the zlib License", "the zlib/libpng License"],
    "Unlicense": ["the Unlicense License", "The Unlicense (public domain)"],
    "WTFPL": ["the WTFPL License", "the Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License", "the CC0 License",
                "the Creative Commons Zero v1.0 Universal License", "the Creative Commons CC0 1.0 Universal License",
                "a Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "PSF-2.0": ["the Python Software Foundation License", "the Python Software Foundation License Version 2",
                "the PSF License"],
    "MS-PL": ["the Microsoft Public License", "the Microsoft Public License (MS-PL)"],
    "Artistic-1.0-Perl": ["the same terms as Perl itself"],
}
for _number, _word in (("2", "Two"), ("3", "Three"), ("4", "Four")):
    NAMES[f"BSD-{_number}-Clause"] = [
        f"the BSD {_number}-Clause License", f"the {_number}-Clause BSD License", f"the {_word}-Clause BSD License",
        f"a BSD {_number}-Clause License", f"BSD {_number}-Clause License", f"the BSD-{_number}-Clause License (BSD)"]
NAMES["BSD-2-Clause"] += ["the Simplified BSD License", "the FreeBSD License"]
NAMES["BSD-3-Clause"] += ["the New BSD License", "the Modified BSD License", "the Revised BSD License"]

#: Licences with versions: identifier, versions, names in full, short names.
VERSIONED = [
    ("Apache", ["1.0", "1.1", "2.0"], ["Apache License", "Apache Software License"], ["Apache"]),
    ("GPL", ["1.0", "2.0", "3.0"], ["GNU General Public License", "GNU GPL"], ["GPL", "GNU GPL"]),
    ("LGPL", ["2.0", "2.1", "3.0"], ["GNU Lesser General Public License", "GNU Library General Public License",
                                    "GNU LGPL"], ["LGPL", "GNU LGPL"]),
    ("AGPL", ["1.0", "3.0"], ["GNU Affero General Public License", "GNU AGPL"], ["AGPL", "GNU AGPL"]),
    ("GFDL", ["1.1", "1.2", "1.3"], ["GNU Free Documentation License"], ["GFDL"]),
    ("MPL", ["1.0", "1.1", "2.0"], ["Mozilla Public License"], ["MPL"]),
    ("EPL", ["1.0", "2.0"], ["Eclipse Public License"], ["EPL"]),
    ("CDDL", ["1.0", "1.1"], ["Common Development and Distribution License"], ["CDDL"]),
    ("EUPL", ["1.1", "1.2"], ["European Union Public License", "European Union Public Licence"], ["EUPL"]),
    ("BSL", ["1.0"], ["Boost Software License"], []),
    ("OFL", ["1.0", "1.1"], ["SIL Open Font License"], ["OFL"]),
    ("AFL", ["2.1", "3.0"], ["Academic Free License"], ["AFL"]),
    ("Artistic", ["1.0", "2.0"], ["Artistic License"], []),
    ("ODbL", ["1.0"], ["Open Database License", "Open Data Commons Open Database License"], ["ODbL"]),
]

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COPYLEFT = [
    ("GPL", "program", "General", ["1", "2", "3"]), ("LGPL", "library", "Lesser General", ["2.1", "3"]),
    ("LGPL", "library", "Library General", ["2"]), ("LGPL", "program", "Lesser General", ["2.1", "3"]),
    ("AGPL", "program", "Affero General", ["3"]),
]

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so")
MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included "
    "in all copies or substantial portions of the Software.")
MIT_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE.")

ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted")
ISC_CONDITION = (", provided that the above copyright notice and this permission notice appear in all copies.")
ISC_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE.")

BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met:")
BSD_TWO = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
BSD_ADVERTISING = (
    " 3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization.")
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
    "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
    "following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you "
    "wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
    "would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not "
    "be misrepresented as being the original software. 3. This notice may not be removed or altered from any source "
    "distribution.")

APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
APACHE_WARRANTY = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
    "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
    "the specific language governing permissions and limitations under the License.")

#: Section 13 of the Affero licence, which otherwise follows the General Public License, version 3.
AFFERO_SECTION = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software. ")

BLOCKS = [
    ("Apache-2.0", APACHE_HEADER), ("Apache-2.0", APACHE_HEADER + APACHE_WARRANTY),
    ("MIT", MIT_GRANT + MIT_CONDITION), ("MIT", MIT_GRANT + MIT_CONDITION + MIT_WARRANTY),
    ("MIT-0", MIT_GRANT + "." + MIT_WARRANTY),
    ("ISC", ISC_GRANT + ISC_CONDITION), ("ISC", ISC_GRANT + ISC_CONDITION + ISC_WARRANTY),
    ("0BSD", ISC_GRANT + "." + ISC_WARRANTY),
    ("BSD", BSD_GRANT), ("BSD-2-Clause", BSD_GRANT + BSD_TWO + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_GRANT + BSD_TWO + " 3." + BSD_NAMES + BSD_WARRANTY),
    ("BSD-4-Clause", BSD_GRANT + BSD_TWO + BSD_ADVERTISING + " 4." + BSD_NAMES + BSD_WARRANTY),
    ("Zlib", ZLIB),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
                "may not use this file except in compliance with the License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _version_wordings(version: str, names: list[str], short: list[str]) -> list[str]:
    return [text for n in sorted({version, version.removesuffix(".0")}) for text in (
        *(f"the {name}{link}{n}" for name in names for link in (" ", ", version ", " v")),
        *(f"version {n} of the {name}" for name in names),
        *(f"the {name}{link}{n}" for name in short for link in (" ", "v")))]


def _declared() -> list[tuple[str, str]]:
    """(identifier, name within a sentence) of all licences."""
    found = [(licence, name) for licence, names in NAMES.items() for name in names]
    for family, versions, names, short in VERSIONED:
        found += [(family, f"the {name}") for name in names]
        found += [(f"{family}-{v}", text) for v in versions for text in _version_wordings(v, names, short)]
    for code, title in CREATIVE_COMMONS.items():
        found += [(f"CC-{code}", f"a Creative Commons {title} License"), (f"CC-{code}", f"CC {code}")]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            area = {"4.0": " International", "3.0": " Unported"}.get(v, " Generic")
            found += [(f"CC-{code}-{v}", text) for text in (
                f"CC {code} {v}", f"the CC {code} {v} License", f"a Creative Commons {title} {v}{area} License",
                f"the Creative Commons {title} {v}{area} License", f"a Creative Commons {title} {v} License",
                f"the Creative Commons {title} {v} License", f"Creative Commons {title} {v}{area}")]
    return found


def _copyleft_headers() -> list[tuple[str, str]]:
    found = []
    for family, what, kind, versions in COPYLEFT:
        start = (f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 f"{kind} Public License")
        for v in versions:
            name = f"{family}-{v if '.' in v else v + '.0'}"
            found += [(name, text) for text in (
                f"{start} as published by the Free Software Foundation, either version {v} of the License, or (at your "
                "option) any later version.",
                f"{start} as published by the Free Software Foundation; version {v} of the License.",
                f"{start} version {v} as published by the Free Software Foundation.")]
    return found


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _full_texts() -> list[tuple[str, str]]:
    found = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    general = dict(found)["GPL-3.0"]
    affero = re.sub(r"GNU(\s+)General", r"GNU\1Affero General", general, flags=re.IGNORECASE)
    return [*found, ("AGPL-3.0", re.sub(r"13\. Use with the GNU\s+Affero General Public License\.",
                                       lambda _: AFFERO_SECTION, affero))]


@lru_cache
def usual_notices(threshold: float = 0.8) -> list[tuple[str, str]]:
    """(licence identifier, text) of all wordings, notices and full texts.

    A wording is left out for a name so short that the sentence around it alone would reach the
    threshold, whatever licence it names; shorter wordings cover that name.
    """
    found = {}
    for licence, name in _declared():
        for wording in WORDINGS:
            text = wording.format(name)
            around = len(_words(wording.format("the" if _words(name)[0] == "the" else ""))) - 1
            if 2 * around < threshold * (around + len(_words(text)) - 1):
                found.setdefault(" ".join(_words(text)), (licence, text))
    return [*found.values(), *BLOCKS, *_copyleft_headers(), *_full_texts()]
