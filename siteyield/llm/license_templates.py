"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a license's text. A match must contain all its distinguishing ``key_words``."""

    license: str
    text: str
    key_words: str = ""


# License names as they appear in notices, with the keywords that distinguish them.
_LICENSE_NAMES = [
    Template("MIT", "the MIT License", "MIT"),
    Template("ISC", "the ISC License", "ISC"),
    Template("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    Template("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    Template("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    Template("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    Template("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    Template(
        "LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"
    ),
    Template(
        "LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"
    ),
    Template(
        "AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"
    ),
    Template("CC0-1.0", "CC0 1.0", "CC0"),
]
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Standard license texts and file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
_GNU_VERSIONS = [
    ("", "2"),
    ("", "3"),
    ("Lesser", "2.1"),
    ("Lesser", "3"),
    ("Affero", "3"),
]

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _creative_commons_templates() -> Iterator[Template]:
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        yield Template(f"CC-{code}-4.0", f"CC {code} 4.0", f"CC {code} 4")
        yield Template(
            f"CC-{code}-4.0", f"a Creative Commons {terms} 4.0", f"{terms} 4"
        )


def _gnu_header_templates() -> Iterator[Template]:
    for kind, version in _GNU_VERSIONS:
        text = _GNU.format(kind=kind, version=version)
        yield Template(f"{kind[:1]}GPL-{float(version)}", text, f"GNU {kind} {version}")


TEMPLATES = (
    *(
        Template(name.license, f"{prefix} {name.text}", name.key_words)
        for name in (*_LICENSE_NAMES, *_creative_commons_templates())
        for prefix in _NOTICE_PREFIXES
    ),
    *_gnu_header_templates(),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("MPL-2.0", _MOZILLA, "Mozilla"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
