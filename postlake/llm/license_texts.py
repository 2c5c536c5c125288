"""Standard licence names and notices, used both as the scanner's templates and as its training data."""

# Sentence templates that grant a named licence.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This file is distributed under the terms of {}.",
    "The text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "Published under {}.",
    "License: {}",
)
SPDX_TAG_TEMPLATE = "SPDX-License-Identifier: {}"

# Each licence family's SPDX identifier, followed by its common names.
LICENSE_NAMES = {
    "MIT": ("MIT", "the MIT License", "an MIT-style license"),
    "Apache": (
        "Apache-2.0",
        "the Apache License, Version 2.0",
        "the Apache Software License",
    ),
    "BSD": (
        "BSD-3-Clause",
        "the BSD 2-Clause License",
        "the BSD License",
        "a BSD-style license",
    ),
    "ISC": ("ISC", "the ISC License"),
    "MPL": (
        "MPL-2.0",
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
    ),
    "GPL": (
        "GPL-3.0",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPLv3",
    ),
    "LGPL": (
        "LGPL-2.1",
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ),
    "AGPL": ("AGPL-3.0", "the GNU Affero General Public License", "the GNU AGPL"),
    "CC-BY": (
        "CC-BY-4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC-BY-SA-4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC-BY-ND-4.0",
        "CC BY-ND 3.0",
        "the Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC-BY-NC-4.0",
        "CC BY-NC 3.0",
        "the Creative Commons Attribution-NonCommercial License",
    ),
    "CC-BY-NC-SA": (
        "CC-BY-NC-SA-4.0",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "CC-BY-NC-ND": (
        "CC-BY-NC-ND-4.0",
        "the Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": ("CC0-1.0", "the CC0 Public Domain Dedication", "the Unlicense"),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation."
)

# Opening sentences of licence texts and standard headers, plus common proprietary notices.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (_GNU_HEADER.format("General"),),
    "LGPL": (_GNU_HEADER.format("Lesser General"),),
    "AGPL": (_GNU_HEADER.format("Affero General"),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Licences outside the listed families, used as training examples for the unknown class.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Open Database License",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "a commercial license",
)

# Synthetic sentences that contain licence keywords but do not grant a licence.
HARD_NEGATIVES = (
    "They studied at MIT and now work for the general public.",
    "The Apache web server was released in the spring.",
    "You need a driving license to rent this car.",
    "The prisoner was released under supervision.",
    "All seats are reserved, and all citizens have equal rights.",
    "The gnu is a large antelope.",
    "Mozilla has published version 2.0 of the software.",
    "The House of Commons debated the creative industries.",
    "The book is available under the counter in the public library.",
    "This work is distributed among the staff free of charge.",
)


def build_templates() -> list[tuple[str, str]]:
    """Return all distinct ``(family, text)`` templates, including British spellings of the grants."""
    grants = [
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    spdx_tags = [
        (family, SPDX_TAG_TEMPLATE.format(names[0]))
        for family, names in LICENSE_NAMES.items()
    ]
    templates = (
        grants
        + spdx_tags
        + [
            (family, notice)
            for family, notices in NOTICES.items()
            for notice in notices
        ]
    )
    british_variants = [
        (family, text.replace("icense", "icence").replace("icenced", "icensed"))
        for family, text in grants
    ]
    return list(dict.fromkeys(templates + british_variants))
