"""Text templates for detecting common public licenses."""

# Maps each SPDX identifier to the license names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
}
# Creative Commons licenses are generated from each combination of terms and each version.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {
    "4.0": "International",
    "3.0": "Unported",
    "2.5": "Generic",
    "2.0": "Generic",
}


def _creative_commons_names(terms: str, version: str) -> list[str]:
    expanded = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    expanded = (
        expanded if version == "4.0" else expanded.replace("NoDerivatives", "NoDerivs")
    )
    return [
        f"CC {terms} {version}",
        f"a Creative Commons {expanded} {version} {_CC_VERSIONS[version]} License",
    ]


_LICENSE_NAMES |= {
    f"CC-{terms}-{version}": _creative_commons_names(terms, version)
    for version in _CC_VERSIONS
    for terms in _CC_COMBINATIONS
}
_NOTICE_VERBS = ("Licensed", "Released", "Distributed")

# License grants and standard headers, as published by the license stewards.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
# The (name, version, date) of each GNU license, substituted into the header and title templates below.
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
_GNU_GRANT = "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License"
_FSF_CLAUSE = "as published by the Free Software Foundation"
_GNU_TEMPLATES = (
    f"{_GNU_GRANT} {_FSF_CLAUSE}, either version {{1}} of the License, or (at your option) any later version.",
    f"{_GNU_GRANT} {_FSF_CLAUSE}, version {{1}}.",
    f"{_GNU_GRANT} version {{1}} {_FSF_CLAUSE}.",
    "GNU {0} Public License, Version {1}, {2}",
)
# Opening lines of the full text of other licenses.
_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0. 1. Definitions",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
}
_PASSAGES = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_LICENSE_TEMPLATES = (
    *_PASSAGES.items(),
    *_TITLES.items(),
    *(
        (spdx, template.format(*parts))
        for spdx, parts in _GNU_LICENSES.items()
        for template in _GNU_TEMPLATES
    ),
    *(
        (spdx, f"{verb} under {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for verb in _NOTICE_VERBS
    ),
)

# (license, template) pairs. A license can have several templates.
COMMON_LICENSES = (
    *_LICENSE_TEMPLATES,
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_LICENSE_TEMPLATES)),
)

# Words that distinguish related licenses: version number components, license names and qualifiers.
VERSION_WORDS = "0 1 2 3 4 5 6 7 8 9 v1 v2 v3"
QUALIFIERS = (
    "lesser library affero gpl lgpl agpl mit isc bsd apache mozilla "
    "nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivatives derivative"
)
