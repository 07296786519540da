"""Licence notice templates and hard negative examples for training the licence classifier."""

# Standard notices and the best-known sentences of each family's licence text.
LICENCE_NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "LGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "AGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "Public-Domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work has been marked as being in the public domain.",
    ],
    "Proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

# Common names for each licence family as they appear in prose.
LICENCE_NAMES = {
    "MIT": ["the MIT License", "the MIT Licence", "the Expat License"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 license",
    ],
    "BSD": [
        "the BSD License",
        "the BSD 3-Clause License",
        "the 2-clause BSD license",
        "a BSD-style license",
    ],
    "ISC": ["the ISC License"],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"],
    "MPL": [
        "the Mozilla Public License",
        "the Mozilla Public License, version 2.0",
        "the MPL 2.0",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ],
    "Public-Domain": ["CC0 1.0", "the CC0 public domain dedication", "the Unlicense"],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
]

# The SPDX identifiers of each family.
SPDX_IDENTIFIERS = {
    "MIT": ["MIT"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC"],
    "GPL": ["GPL-2.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1-only", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL": ["MPL-2.0"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "Public-Domain": ["CC0-1.0", "Unlicense"],
}

# Synthetic sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = [
    "The bar lost its license and was released from the lease.",
    "Both studied at MIT under the same professor.",
    "The Apache server was released in a new version.",
    "The general public has no right to use this source of water.",
    "All seats are reserved, and the rights of the guests are respected.",
    "A gnu grazed on the commons under the trees.",
    "Permission was granted to any person, free of charge.",
    "Mozilla published version 2.0 of the software.",
    "The creative work was distributed by mail, with a cc to the publisher.",
    "This domain is not available to the public.",
    "BSD is an operating system, and its source code is old.",
    "The terms of the GPL and the MIT License are often compared.",
]
NON_LICENCE_TERMS = [
    "the Gambling Act",
    "a separate license",
    "the name of the author",
    "pressure",
    "the Acme License 2.0",
]


def templates() -> list[tuple[str, str]]:
    """Return all licence templates as (family, text) pairs."""
    return [
        *(
            (family, notice)
            for family, notices in LICENCE_NOTICES.items()
            for notice in notices
        ),
        *(
            (family, grant.format(name))
            for family, names in LICENCE_NAMES.items()
            for name in names
            for grant in GRANT_TEMPLATES
        ),
        *(
            (family, f"SPDX-License-Identifier: {name}")
            for family, names in SPDX_IDENTIFIERS.items()
            for name in names
        ),
    ]


def build_negative_examples() -> list[str]:
    """Return example sentences that do not belong to any licence family."""
    return [
        *HARD_NEGATIVES,
        *(
            grant.format(name)
            for name in NON_LICENCE_TERMS
            for grant in GRANT_TEMPLATES
        ),
    ]
