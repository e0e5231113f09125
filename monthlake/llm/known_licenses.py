"""The default license catalog, used when a scan is not given a custom one."""

from collections.abc import Iterator
from itertools import product

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)

ALL_RIGHTS_RESERVED = "All rights reserved."

# Templates for notices that declare a work's license.
NOTICE_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# SPDX identifier, category and aliases of common licenses.
KNOWN_LICENSES = (
    ("CC0-1.0", "public-domain", ("CC0", "CC0 1.0 Universal")),
    ("Unlicense", "public-domain", ()),
    ("0BSD", "permissive", ("BSD Zero Clause License",)),
    ("MIT", "permissive", ("MIT License", "MIT License (MIT)")),
    ("ISC", "permissive", ("ISC License",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License", "New BSD License")),
    ("Apache-2.0", "permissive", ("Apache License 2.0", "Apache License, Version 2.0")),
    (
        "CC-BY-4.0",
        "permissive",
        ("Creative Commons Attribution 4.0 International License",),
    ),
    (
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    ),
    (
        "LGPL-3.0-only",
        "copyleft",
        ("LGPLv3", "GNU Lesser General Public License, version 3"),
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        ("GPL-2.0", "GPLv2", "GNU General Public License, version 2"),
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        ("GPL-3.0", "GPLv3", "GNU General Public License, version 3"),
    ),
    (
        "GPL-3.0-or-later",
        "copyleft",
        ("GNU General Public License, version 3 or later",),
    ),
    (
        "AGPL-3.0-only",
        "copyleft",
        ("AGPLv3", "GNU Affero General Public License, version 3"),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        ("Creative Commons Attribution-NoDerivatives 4.0 International License",),
    ),
)

# Standard full texts of short licenses and standard headers of long ones.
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

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
"""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "GPL-3.0-or-later": _GPL_HEADER,
}


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (license id, category, text) for each notice and each license text with common headings."""
    yield "LicenseRef-All-Rights-Reserved", "reserved", ALL_RIGHTS_RESERVED
    for spdx_id, category, aliases in KNOWN_LICENSES:
        titles = [
            " ".join(words) for words in product(("", "the"), (spdx_id, *aliases))
        ]
        # Matching ignores spaces, so skip "a" before abbreviations: "a GPL" would match "AGPL".
        titles += [f"a {alias}" for alias in aliases if " " in alias]
        texts = [
            template.format(title) for template in NOTICE_TEMPLATES for title in titles
        ]
        if spdx_id in LICENSE_TEXTS:
            parts = product(
                ("", *titles), ("", ALL_RIGHTS_RESERVED), [LICENSE_TEXTS[spdx_id]]
            )
            texts += map("\n".join, parts)
        yield from ((spdx_id, category, text) for text in texts)
