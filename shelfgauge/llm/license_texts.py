"""Training data for the licence classifier: licence names, notices and negative examples."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The names, SPDX identifiers and notice sentences of a licence family."""

    names: tuple[str, ...]
    spdx_ids: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


def _build_gnu_family(name: str, abbr: str, *versions: str) -> LicenseFamily:
    return LicenseFamily(
        names=(
            f"GNU {name}",
            f"GNU {abbr}",
            f"{abbr} license",
            *(
                f"GNU {name}, version {version.removesuffix('.0')}"
                for version in versions
            ),
            *(f"{abbr}v{version.removesuffix('.0')}" for version in versions),
        ),
        spdx_ids=tuple(
            f"{abbr}-{v}{suffix}" for v in versions for suffix in ("", "-or-later")
        ),
        notices=(
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} as published by the Free Software Foundation",
            f"You should have received a copy of the GNU {name} along with this program.",
        ),
    )


def _build_creative_commons_family(*terms: tuple[str, str]) -> LicenseFamily:
    formats = (
        "CC {short}",
        "CC {short} 3.0",
        "CC {short} 4.0",
        "Creative Commons {name} License",
        "Creative Commons {name} 3.0 Unported License",
        "Creative Commons {name} 4.0 International License",
    )
    return LicenseFamily(
        names=tuple(
            fmt.format(short=abbr, name=name) for abbr, name in terms for fmt in formats
        ),
        spdx_ids=tuple(f"CC-{abbr}-4.0" for abbr, _ in terms),
    )


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "Expat License", "MIT open source license"),
        ("MIT", "MIT-0"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 license",
            "Apache Software License",
        ),
        ("Apache-2.0", "Apache-1.1"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
            "new BSD licence",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC licence"),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"),
        ("MPL-2.0", "MPL-1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL", "2.0", "3.0"),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", "2.1", "3.0"),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", "3.0"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero license", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "This work has been dedicated to the public domain.",
            "has waived all copyright and related or neighboring rights to this work",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "End User License Agreement"),
        (),
        (
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Sentence templates that cite a licence by name.
CITATION_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Copyright (c) the contributors. Published under {}.",
    "License: {}",
)
SPDX_TAG = "SPDX-License-Identifier: {}"
# Templates for the second and later licences in a compound SPDX expression.
SPDX_OPERANDS = ("OR {}", "AND {}")

# Licences outside FAMILIES, used as training examples for the "unknown" class.
OTHER_LICENSES = LicenseFamily(
    names=(
        "Academic Free License version 3.0",
        "Artistic License 2.0",
        "Boost Software License, Version 1.0",
        "Business Source License 1.1",
        "Common Development and Distribution License",
        "Eclipse Public License, version 2.0",
        "European Union Public Licence",
        "GNU Free Documentation License",
        "LaTeX Project Public License",
        "Open Database License",
        "Open Government Licence",
        "PHP License, version 3",
        "SIL Open Font License",
        "Vim license",
        "zlib License",
    ),
    spdx_ids=(
        "AFL-3.0",
        "Artistic-2.0",
        "BSL-1.0",
        "EPL-2.0",
        "EUPL-1.2",
        "OFL-1.1",
        "Zlib",
    ),
)

# Hard negatives: sentences that use licence vocabulary without stating a licence.
NEGATIVE_EXAMPLES = (
    "Her driving license was suspended for a year.",
    "The restaurant is licensed to sell wine and beer.",
    "You need a fishing licence to use the lake.",
    "The city issued a business license under the new rules.",
    "Only a licensed electrician may do this work.",
    "The license plate was found under the bridge.",
    "He studied physics at MIT and later taught there.",
    "The Apache people have lived in the region for centuries.",
    "Restart the Apache web server after you modify the file.",
    "The gnu is a large antelope.",
    "GNU tools are available on Linux and BSD systems.",
    "Mozilla released version 2.0 of its browser to the general public.",
    "Version 3.0 was released under great time pressure.",
    "The prisoner was released under the terms of the agreement.",
    "The park is open to the public and free of charge.",
    "All seats are reserved for members.",
    "All people have equal rights under the law.",
    "The bill was debated in the House of Commons.",
    "This work is the most creative of all her projects.",
    "The attribution of the painting is disputed by international experts.",
    "Please cc the team by Friday.",
    "The software is distributed over many machines.",
    "The source of the river can be found in the mountains.",
    "The book was published under a false name.",
    "You can obtain a copy of the report at the front desk.",
    "Permission to land was granted without delay.",
    "Register a domain for your public website.",
    "The court heard a case about copyright law.",
    "Offers are subject to the following terms and conditions.",
    "The lesser of 2.1 and 4.0 is 2.1.",
)

# Matching corpus paragraphs might state a licence, so they are never used as negative examples.
LEGAL_TERMS_PATTERN = (
    "(?i)licen[cs]|copyright|rights|public domain|permission|prohibited|redistribut|commons"
    r"|\b(?:[al]?gpl(?:v\d)?|mpl|cc0?|apache)\b"
)
