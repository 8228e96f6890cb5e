"""Templates for the full texts, standard notices and SPDX tags of common licenses."""

from dataclasses import dataclass
from pathlib import Path

LICENSE_TEXTS_DIR = Path(__file__).with_name("data") / "licenses"


@dataclass(frozen=True)
class Template:
    """A license notice template.

    All ``key_words`` must match. The first triggers alignment, so it should be rare in other text.
    """

    license: str
    key_words: str
    text: str


# The texts in ``LICENSE_TEXTS_DIR`` are verbatim. Each keyword occurs once in its license text and
# rarely in other text.
_KEY_WORDS_OF_FULL_TEXTS = {
    "Apache-2.0": "elaborations",
    "Artistic-1.0-Perl": "semblance",
    "CC0-1.0": "contravention",
    "GFDL-1.2": "straightforwardly",
    "GFDL-1.3": "straightforwardly",
    "GPL-1.0": "conspicuously",
    "GPL-2.0": "conspicuously",
    "GPL-3.0": "conspicuously",
    "LGPL-2.0": "irreversible",
    "LGPL-2.1": "irreversible",
    "LGPL-3.0": "accessors",
    "MPL-1.1": "decompression",
    "MPL-2.0": "infringements",
}
_SPDX_ONLY_LICENSES = (
    "0BSD Artistic-2.0 BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 Zlib".split()
)
_GNU_LICENSES = (
    ("GPL", "gnu", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "gnu library", "GNU Library General Public License", ("2",)),
    ("LGPL", "gnu lesser", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "affero", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)


def _build_gnu_templates() -> list[Template]:
    return [
        Template(f"{family}-{float(version)}", f"{keywords} under {version}", text)
        for family, keywords, name, versions in _GNU_LICENSES
        for version in versions
        for text in (
            f"Licensed under the {name}, version {version}.",
            f"This work is licensed under the {name}, version {version}.",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
        )
    ]


def _build_creative_commons_templates() -> list[Template]:
    return [
        Template(
            f"CC-{terms}-{version}",
            f"{name} {version}",
            text.format(f"{name} {version}"),
        )
        for terms, full_name in _CREATIVE_COMMONS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for name, text in (
            (f"CC {terms}", "Licensed under {}."),
            (
                f"Commons {full_name}",
                "This work is licensed under a Creative {} License.",
            ),
        )
    ]


# Licenses are named by their SPDX identifiers.
_NOTICE_TEMPLATES = (
    Template(
        "LicenseRef-All-Rights-Reserved", "reserved rights all", "All rights reserved."
    ),
    Template("MIT", "mit license under", "Released under the MIT License."),
    Template("MIT", "mit license under", "Licensed under the MIT License."),
    Template(
        "MIT",
        "sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    Template(
        "Apache-2.0",
        "apache 2 under",
        "Licensed under the Apache License, Version 2.0.",
    ),
    Template(
        "Apache-2.0",
        "apache 2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", "redistribution reproduce", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause",
        "redistribution endorse",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "ISC",
        "hereby fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "MPL-1.1",
        "mozilla 1 subject",
        "The contents of this file are subject to the Mozilla Public License Version 1.1.",
    ),
    Template(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "cc0", "This work is marked with CC0 1.0."),
    Template("CC0-1.0", "cc0", "Dedicated to the public domain under CC0 1.0."),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
    *(
        Template(
            license_id,
            keywords,
            (LICENSE_TEXTS_DIR / f"{license_id}.txt").read_text(encoding="utf-8"),
        )
        for license_id, keywords in _KEY_WORDS_OF_FULL_TEXTS.items()
    ),
)
TEMPLATES = _NOTICE_TEMPLATES + tuple(
    Template(license_id, f"spdx {license_id}", f"SPDX-License-Identifier: {license_id}")
    for license_id in dict.fromkeys(
        [*(template.license for template in _NOTICE_TEMPLATES), *_SPDX_ONLY_LICENSES]
    )
)
