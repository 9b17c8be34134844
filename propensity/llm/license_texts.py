"""Reference texts and templates used to detect licence notices."""

# The names and SPDX identifiers that notices use for each licence family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT", "the Expat License"),
    "ISC": ("the ISC License", "ISC"),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "a BSD-style license",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the Eclipse Public License", "EPL-2.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "GFDL": (
        "the GNU Free Documentation License",
        "the GNU FDL",
        "GFDL-1.2",
        "GFDL-1.3",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "the Unlicense"),
}

# Sentence templates that declare a licence.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is distributed under the terms of {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "This package is dual licensed under {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Templates that mention a licence without granting it.
NON_NOTICE_TEMPLATES = (
    "Not licensed under {}.",
    "Not released under {}.",
    "This work is not licensed under {}.",
    "This project is not distributed under the terms of {}.",
    "No longer available under {}.",
    "Unlike {}, this is",
    "compatible with {}",
    "a license such as {}",
)

# Boilerplate clauses from the licence texts, and from notices that do not name a licence.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Licences outside the families above, so the classifier learns that a notice template alone implies no family.
OTHER_LICENSE_NAMES = (
    "the Artistic License 2.0",
    "the zlib License",
    "the Boost Software License, Version 1.0",
    "the Open Font License",
    "the Common Public License, version 1",
    "a commercial license",
    "the license below",
    "the same terms as the original",
)

# Ordinary sentences that share vocabulary with notices but grant no licence.
HARD_NEGATIVES = (
    "You need a license to drive a truck on a public road.",
    "The prisoner was released under the terms of an amnesty.",
    "The general public may use the library free of charge.",
    "After two years at MIT they wrote version 2 of the program.",
    "The Apache web server is available for any system, and so is the Mozilla browser.",
    "All seats are reserved, and all workers have the same rights.",
    "Permission was granted to copy the list of conditions for the following meeting.",
    "The eclipse was visible from the commons, as published by the foundation.",
    "This software builds with the GNU compiler on BSD systems, in source and binary forms.",
    "This work is creative, but the attribution of the painting is subject to doubt.",
    "The restaurant is licensed under state law, provided that it closes by midnight.",
    "Copyright law is applicable to any person who distributes a copy of a file in this domain.",
)

UNKNOWN, PROPRIETARY = "unknown", "proprietary"


def build_labelled_notices() -> list[tuple[str, str]]:
    """Return ``(family, text)`` pairs, using ``UNKNOWN`` for texts that are not a notice of any known family."""
    names = [
        (family, name)
        for family, aliases in {**LICENSE_NAMES, UNKNOWN: OTHER_LICENSE_NAMES}.items()
        for name in aliases
    ]
    notices = [
        (family, template.format(name))
        for family, name in names
        for template in NOTICE_TEMPLATES
    ]
    non_notices = [
        (UNKNOWN, template.format(name))
        for _, name in names
        for template in NON_NOTICE_TEMPLATES
    ]
    clauses = [
        (family, text)
        for family, texts in {**CLAUSES, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    return (
        notices
        + [(family, _format_as_heading(name)) for family, name in names]
        + non_notices
        + clauses
    )


def _format_as_heading(name: str) -> str:
    """Format a licence name as a heading or badge, e.g. ``MIT License`` or ``GPLv3 licensed``."""
    return name.removeprefix("the ").removeprefix("a ") + (
        "" if "icense" in name else " licensed"
    )
