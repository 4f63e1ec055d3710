"""Text templates for common licenses and their standard notices, keyed by SPDX identifier."""

from __future__ import annotations

import re
from pathlib import Path

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {}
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
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {name} for more details.
"""

# Name and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Abbreviation and full name of each Creative Commons variant.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_notices(*names: str) -> list[str]:
    verbs = ("Licensed", "Released", "Distributed")
    return [f"{verb} under {name}" for name in names for verb in verbs]


def _load_full_texts(spdx_id: str) -> list[str]:
    """Load a license's full text, if bundled, plus a terms-only variant if it has an appendix."""
    path = Path(__file__).parent / "license_texts" / f"{spdx_id}.txt"
    if not path.exists():
        return []
    text = path.read_text(encoding="utf-8")
    terms, end_marker, appendix = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end_marker] if appendix.strip() else [text]


def _derive_full_texts(spdx_id: str, name_pattern: str, new_name: str) -> list[str]:
    return [
        re.sub(name_pattern, new_name, text, flags=re.IGNORECASE)
        for text in _load_full_texts(spdx_id)
    ]


# These licenses share most of their text with a bundled license and would be misclassified as it.
# If their own text is not bundled, fall back to the similar text with the license name substituted.
_DERIVED_TEXTS = {
    "AGPL-3.0": _derive_full_texts("GPL-3.0", r"GNU\s+General", "GNU Affero General"),
    **{
        f"CC-{abbrev}-4.0": _derive_full_texts(
            "CC-BY-SA-4.0", "Attribution-ShareAlike", full_name
        )
        for abbrev, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    },
}

_SHORT_TEMPLATES = {
    "MIT": [_MIT, *_build_notices("the MIT License")],
    "ISC": [_ISC, *_build_notices("the ISC License")],
    "BSD-2-Clause": [_BSD.format(""), *_build_notices("the BSD 2-Clause License")],
    "BSD-3-Clause": [
        _BSD.format(_BSD_THIRD_CLAUSE),
        *_build_notices("the BSD 3-Clause License"),
    ],
    "Apache-2.0": [_APACHE, *_build_notices("the Apache License, Version 2.0")],
    "MPL-2.0": [_MPL, *_build_notices("the Mozilla Public License 2.0")],
    "Unlicense": [_UNLICENSE],
    "CC0-1.0": [
        "CC0 1.0 Universal Public Domain Dedication",
        *_build_notices("CC0 1.0"),
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    **{
        spdx_id: [
            _GNU.format(name=name, version=version),
            *_build_notices(f"the {name}, version {version}"),
        ]
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{abbrev}-4.0": _build_notices(
            f"CC {abbrev} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        for abbrev, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    },
}

LICENSE_TEMPLATES: dict[str, list[str]] = {
    spdx_id: [
        *short_templates,
        *(_load_full_texts(spdx_id) or _DERIVED_TEXTS.get(spdx_id, [])),
    ]
    for spdx_id, short_templates in _SHORT_TEMPLATES.items()
}
