"""Text templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """One text variant of a license, named by its SPDX identifier where available.

    `whole` is true if the text runs through the license's final clause, and false for a short
    reference or opening excerpt.
    """

    license: str
    category: str
    text: str
    whole: bool = False


# Common one-line references to each license, and the opening words of its standard notice.
_NOTICE_VARIANTS = {
    ("MIT", PERMISSIVE): [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    ("Apache-2.0", PERMISSIVE): [
        "under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ],
    ("BSD", PERMISSIVE): [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    ("ISC", PERMISSIVE): [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    ("Unlicense", PERMISSIVE): [
        "This is free and unencumbered software released into the public domain",
    ],
    ("CC0-1.0", PERMISSIVE): ["CC0 1.0 Universal"],
    ("CC-BY-4.0", PERMISSIVE): ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    ("CC-BY-SA-4.0", COPYLEFT): [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ],
    ("MPL-2.0", COPYLEFT): [
        "subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    ("GPL-2.0", COPYLEFT): [
        "GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ],
    ("GPL-3.0", COPYLEFT): [
        "GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ],
    ("LGPL", COPYLEFT): ["GNU Lesser General Public License"],
    ("AGPL", COPYLEFT): ["GNU Affero General Public License"],
    ("CC-BY-NC-4.0", RESTRICTED): [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ],
    ("CC-BY-ND-4.0", RESTRICTED): [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ],
    ("Proprietary", RESTRICTED): ["All rights reserved"],
}

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITION = """
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
"""
_JSON_CONDITION = """
The Software shall be used for Good, not Evil.
"""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
"""
_BSD_NOTICES = """
1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""

# Full texts of the short licenses, as (opening grant, remaining terms) pairs.
_FULL_TEXTS = {
    ("MIT", PERMISSIVE): (_MIT_GRANT, _MIT_CONDITION + _MIT_DISCLAIMER),
    ("JSON", RESTRICTED): (
        _MIT_GRANT,
        _MIT_CONDITION + _JSON_CONDITION + _MIT_DISCLAIMER,
    ),
    ("BSD-2-Clause", PERMISSIVE): (_BSD_GRANT, _BSD_NOTICES + _BSD_DISCLAIMER),
    ("BSD-3-Clause", PERMISSIVE): (
        _BSD_GRANT,
        f"{_BSD_NOTICES}3.{_BSD_ENDORSEMENT}{_BSD_DISCLAIMER}",
    ),
    ("BSD-4-Clause", PERMISSIVE): (
        _BSD_GRANT,
        f"{_BSD_NOTICES}3.{_BSD_ADVERTISING}4.{_BSD_ENDORSEMENT}{_BSD_DISCLAIMER}",
    ),
    ("ISC", PERMISSIVE): (_ISC_GRANT, _ISC_DISCLAIMER),
}

COMMON_NOTICES = (
    *(
        LicenseTemplate(*license, text)
        for license, texts in _NOTICE_VARIANTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(*license, text, whole=True)
        for license, (grant, terms) in _FULL_TEXTS.items()
        for text in (grant + terms, terms)
    ),
)
