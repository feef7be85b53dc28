"""Built-in licence templates: the published texts of short licences and the standard notices of longer ones."""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"
UNCLASSIFIED = "unclassified"


class Template(NamedTuple):
    """A text variant of a licence, labelled with its SPDX identifier if it has one."""

    license: str
    category: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# (SPDX identifier, name, version) for each GNU licence.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Licence names and prefixes that are combined into one-line notices.
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, "the MIT License"),
    ("ISC", PERMISSIVE, "the ISC License"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, Version 2.0"),
    *(
        (spdx, COPYLEFT, f"the {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0"),
    ("CC-BY-4.0", PERMISSIVE, "CC BY 4.0"),
    (
        "CC-BY-4.0",
        PERMISSIVE,
        "a Creative Commons Attribution 4.0 International License",
    ),
    ("CC-BY-SA-4.0", COPYLEFT, "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC-BY-ND-4.0", RESTRICTED, "CC BY-ND 4.0"),
    (
        "CC-BY-ND-4.0",
        RESTRICTED,
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("CC-BY-NC-4.0", RESTRICTED, "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        RESTRICTED,
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-NC-SA-4.0", RESTRICTED, "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", RESTRICTED, "CC BY-NC-ND 4.0"),
)
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

TEMPLATES = (
    Template("MIT", PERMISSIVE, _MIT),
    Template("MIT", PERMISSIVE, f"{_MIT} {_MIT_DISCLAIMER}"),
    Template("ISC", PERMISSIVE, _ISC),
    Template("BSD-2-Clause", PERMISSIVE, _BSD),
    Template("BSD-2-Clause", PERMISSIVE, f"{_BSD} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", PERMISSIVE, f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"
    ),
    Template("Apache-2.0", PERMISSIVE, _APACHE),
    Template("MPL-2.0", COPYLEFT, _MPL),
    *(
        Template(spdx, COPYLEFT, _GNU.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    Template("All-Rights-Reserved", RESERVED, "All rights reserved."),
    *(
        Template(spdx, category, f"{prefix} {name}.")
        for spdx, category, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
)
