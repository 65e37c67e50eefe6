"""Licence notice templates, based on each licence's published standard notice."""

from __future__ import annotations

UNKNOWN = "unknown"

# Common names and aliases for each licence family.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPLv3"],
    "MPL": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 1.1",
        "MPL 2.0",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0 Public Domain Dedication", "Unlicense"],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "License: {}",
]

# Standard notices and SPDX identifiers for each licence family.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": ["SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA": ["SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-ND": ["SPDX-License-Identifier: CC-BY-ND-4.0"],
    "CC-BY-NC": ["SPDX-License-Identifier: CC-BY-NC-4.0"],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or "
        "by any means without the prior written permission of the publisher.",
    ],
}

# Sentences that share vocabulary with licence notices but don't grant or reserve any rights.
HARD_NEGATIVES = [
    "You need a license to drive on public roads.",
    "The restaurant is licensed under the rules of the city.",
    "He was released under the terms of the agreement.",
    "She studied at MIT and then worked on free software.",
    "The Apache web server was upgraded to version 2.0.",
    "The museum is open to the general public, free of charge.",
    "All seats are reserved, and members have the same rights.",
    "This work is creative, and the commons are international.",
    "Mozilla released a new version of its browser.",
    "The source code runs on BSD and on GNU systems.",
    "The text is available under the first heading of this file.",
    "Permission is granted to any person who asks for a copy.",
    "The domain name was distributed to the public by mistake.",
]


def builtin_templates() -> list[tuple[str, str]]:
    """Return all built-in templates as ``(family, text)`` pairs."""
    grants = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in GRANT_TEMPLATES
    ]
    return grants + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]
