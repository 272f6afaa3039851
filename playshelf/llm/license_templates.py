"""Default licence texts and notices for licence detection, labelled with their SPDX identifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Template:
    """One text variant of a licence. `family` is its category, such as permissive or copyleft."""

    license: str
    family: str
    text: str


def read_templates(folder: str, family: str = "unclassified") -> list[Template]:
    """Load one template per `<licence>.txt` file in a local folder, such as a copy of the SPDX licence texts."""
    return [
        Template(file.stem, family, file.read_text("utf-8"))
        for file in sorted(Path(folder).glob("*.txt"))
    ]


# Official texts of short licences and standard headers of longer ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_APACHE_TERMS = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_MOZILLA_GRANT = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

# GNU licences: short name, full name and version.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)
# Creative Commons licences: family by element combination, full element names, and versions.
_CC_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _build_license_templates(
    spdx_id: str, family: str, names: list[str], *texts: str
) -> list[Template]:
    notices = [
        f"SPDX-License-Identifier: {spdx_id}",
        *(f"Licensed under {name}" for name in names),
    ]
    return [Template(spdx_id, family, text) for text in (*notices, *texts)]


def _generate_builtin_templates() -> Iterator[Template]:
    yield Template(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    )
    yield from _build_license_templates(
        "MIT",
        "permissive",
        ["the MIT License"],
        _MIT_GRANT,
        f"{_MIT_GRANT}\n\n{_MIT_TERMS}",
    )
    yield from _build_license_templates(
        "ISC", "permissive", ["the ISC License"], _ISC_GRANT
    )
    for n, clauses in (
        (2, _BSD_CLAUSES),
        (3, f"{_BSD_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}"),
    ):
        text = f"{clauses}\n\n{_BSD_DISCLAIMER}"
        yield from _build_license_templates(
            f"BSD-{n}-Clause", "permissive", [f"the BSD {n}-Clause License"], text
        )
    names = ["the Apache License, Version 2.0", "the Apache 2.0 License"]
    yield from _build_license_templates(
        "Apache-2.0",
        "permissive",
        names,
        _APACHE_GRANT,
        f"{_APACHE_GRANT} {_APACHE_TERMS}",
    )
    yield from _build_license_templates(
        "MPL-2.0",
        "copyleft",
        ["the Mozilla Public License, version 2.0"],
        _MOZILLA_GRANT,
    )
    yield from _build_license_templates(
        "Unlicense", "public-domain", ["the Unlicense"], _UNLICENSE_GRANT
    )
    yield from _build_license_templates("CC0-1.0", "public-domain", ["CC0 1.0"])
    for short_name, name, version in _GNU_LICENSES:
        names = [
            f"the {name}, version {version}",
            f"the GNU {short_name} v{version}",
            f"the {short_name}v{version}",
        ]
        grant = _GNU_GRANT.format(name=name, version=version)
        yield from _build_license_templates(
            f"{short_name}-{float(version)}", "copyleft", names, grant
        )
    for elements, family in _CC_FAMILIES.items():
        name = "-".join(_CC_ELEMENTS[element] for element in elements.split("-"))
        for version, scope in _CC_VERSIONS.items():
            names = [
                f"CC {elements} {version}",
                f"a Creative Commons {name} {version} {scope} License",
            ]
            yield from _build_license_templates(
                f"CC-{elements}-{version}", family, names
            )


TEMPLATES = tuple(_generate_builtin_templates())
