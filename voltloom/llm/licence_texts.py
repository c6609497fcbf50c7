"""Default reference texts for licence scanning: short licences in full, and common notices.

Each is keyed by its SPDX identifier. For long licences, load a copy of the SPDX licence list with
`licences.read_licence_folder`.
"""

from collections.abc import Iterator

_MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_MIT_WARRANTY}"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
ZERO_BSD = f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"
ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
in all copies.
{_ISC_WARRANTY}"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
"""
_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

# Aliases used for each licence in notices, in addition to its SPDX identifier.
LICENCE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
_SUBJECTS = ("", "This work is ", "This software is ", "This project is ")
_VERBS = ("licensed", "released", "distributed")


def build_bsd_text(n_clauses: int, numbered: bool = True) -> str:
    """Build the text of the 2-clause or 3-clause BSD licence."""
    clauses = (
        f"{f'{n}.' if numbered else '*'} {_BSD_CLAUSES[n - 1]}"
        for n in range(1, n_clauses + 1)
    )
    return "\n".join([_BSD_GRANT, *clauses, _BSD_WARRANTY])


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) for each full text, with and without a title, and each notice."""
    bodies = [
        ("0BSD", ZERO_BSD),
        ("Apache-2.0", APACHE_HEADER),
        ("ISC", ISC),
        ("MIT", MIT),
    ]
    bodies += [
        (f"BSD-{n}-Clause", build_bsd_text(n, numbered))
        for n in (2, 3)
        for numbered in (True, False)
    ]
    for spdx_id, body in bodies:
        for title in ("", *_get_name_variants(spdx_id)):
            yield spdx_id, f"{title}\n{body}"
    for spdx_id in LICENCE_NAMES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for name in _get_name_variants(spdx_id):
            yield from (
                (spdx_id, f"{s}{verb} under {name}.")
                for s in _SUBJECTS
                for verb in _VERBS
            )
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."


def _get_name_variants(spdx_id: str) -> list[str]:
    return [
        article + name
        for name in (spdx_id, *LICENCE_NAMES[spdx_id])
        for article in ("", "the ")
    ]
