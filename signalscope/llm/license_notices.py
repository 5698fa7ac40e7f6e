"""What licences look like in documents: (SPDX identifier, text) templates.

There are three sorts, several of them to one identifier: whole licence texts, the notices
that licences ask to be put into files, and statements of a few words.
"""

from __future__ import annotations

from importlib.resources import files

_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
          "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
          "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
          "notice and this permission notice shall be included in all copies or substantial portions of the Software. ")
_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
          "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
          "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
          "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
            "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
            "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
            "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
            "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
            "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
            "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("MIT", _GRANT + _AS_IS),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *[(f"{short}-{version}", f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
       f"the Free Software Foundation, either version {version.removesuffix('.0')} of the License")
      for short, name, versions in (("GPL", "General Public License", ("1.0", "2.0", "3.0")),
                                    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                    ("LGPL", "Library General Public License", ("2.0",)),
                                    ("AGPL", "Affero General Public License", ("3.0",))) for version in versions],
]


def _statements() -> list[tuple[str, str]]:
    """Statements such as "under the MIT License": whatever word comes before."""
    out = []
    for identifier, *names in (
            ("MIT", "MIT"), ("ISC", "ISC"), ("Zlib", "zlib"), ("BSL-1.0", "Boost Software"), ("BSD-2-Clause", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
            ("BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD")):
        out += [(identifier, f"under the {name} License") for name in names]
    for short, name, versions in (
            ("Apache", "Apache License", ("1.1", "2.0")), ("MPL", "Mozilla Public License", ("1.1", "2.0")),
            ("EPL", "Eclipse Public License", ("1.0", "2.0")), ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)),
            ("AGPL", "GNU Affero General Public License", ("3.0",)), ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3"))):
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                out += [(f"{short}-{version}", f"under {the} {name} {v}{number}") for the in ("the", "the terms of the")
                        for v in ("version ", "v. ", "v", "")]
                out += [(f"{short}-{version}", f"under the {form}") for form in (f"{short} {number}", f"{short} v{number}", f"{short} version {number}")]
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for kind, name in kinds.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out += [(f"CC-{kind}-{version}", f"under {form} {version}") for form in (
                f"CC {kind}", f"a CC {kind}", f"the CC {kind}", f"Creative Commons {name}", f"a Creative Commons {name}", f"the Creative Commons {name}")]
    return out + [("CC0-1.0", f"under {form} 1.0") for form in ("CC0", "the CC0", "Creative Commons Zero")]


def notices() -> list[tuple[str, str]]:
    """Every template."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files(__package__) / "license_texts").iterdir()]
    return NOTICES + _statements() + sorted(texts)
