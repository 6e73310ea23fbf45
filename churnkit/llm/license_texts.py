"""Public licence texts and notices that documents are compared with, by SPDX name.

Placeholders for years and holders are left out; comparison ignores case and
punctuation.  Relatives of a licence need templates of their own, or their texts would
pass for it.  Long licences are complete in the folder ``license_files``.
"""

import re
from importlib.resources import files

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
MIT_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)

NETWORK_CLAUSE = (
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently "
    "offer all users interacting with it remotely through a computer network (if your version supports such interaction) an "
    "opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a "
    "network server at no charge, through some standard or customary means of facilitating copying of software."
)

GNU = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
NAMED = [
    ("MIT", "MIT"),
    ("ISC", "ISC"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("LicenseRef-BSD", "BSD"),
    ("Apache-2.0", "Apache 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    *[(name, name.replace("-", " ")) for name, _, _ in GNU],
]
COMPLETE = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]


def complete_text(name: str) -> str:
    return files("churnkit.llm").joinpath("license_files", f"{name}.txt").read_text("utf-8")


def without_endorsement(bsd: str) -> str:
    """The two-clause BSD licence, from the one with three clauses."""
    return bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE IS") :]


def affero(gpl: str) -> str:
    """The GPL-3.0 with the name and the network clause of the Affero licence, which is
    otherwise nearly the same; close enough to tell the two apart."""
    named = re.sub(r"(GNU\s+)(General)", r"\1Affero \2", gpl, flags=re.IGNORECASE)
    return re.sub(r"(\n  13\. [^\n]*\n)", lambda heading: f"{heading[0]}\n{NETWORK_CLAUSE}\n", named)


TEMPLATES = [
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_WARRANTY}"),
    ("ISC", ISC_GRANT),
    ("ISC", f"{ISC_GRANT} {ISC_WARRANTY}"),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", MPL_HEADER),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *[(name, f"Released under the {title} License.") for name, title in NAMED],
    *[(name, f"This project is licensed under the terms of the {title} license.") for name, title in NAMED],
    *[(name, GNU_HEADER.format(title, version)) for name, title, version in GNU],
    *[(name, f"This work is licensed under the GNU {title} Public License, version {version}.") for name, title, version in GNU],
    *[(f"CC-{short}-{v}", f"Licensed under CC {short} {v}.") for short, _ in CREATIVE_COMMONS for v in ("3.0", "4.0")],
    *[
        (f"CC-{short}-{v}", f"This work is licensed under a Creative Commons {title} {v} {scope} License.")
        for short, title in CREATIVE_COMMONS
        for v, scope in (("3.0", "Unported"), ("4.0", "International"))
    ],
    *[(name, complete_text(name)) for name in COMPLETE],
    ("AGPL-3.0", affero(complete_text("GPL-3.0"))),
    ("BSD-2-Clause", without_endorsement(complete_text("BSD-3-Clause"))),
]
