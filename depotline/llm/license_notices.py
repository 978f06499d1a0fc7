"""Names and standard notice templates of common licenses, keyed by SPDX id.

Phrases between asterisks distinguish a notice from those of similar licenses and must match exactly.
"""

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the *{name}* as "
    "published by the Free Software Foundation, either *version {version}{ending}*"
)
_GNU_HEADING = "*{name} Version {version}, {date}*"
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
_GFDL_VERSIONS = ("1.1", "1.2", "1.3")
_GFDL_GRANT = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the "
    "GNU Free Documentation *License, Version {version}* or any later version published by the "
    "Free Software Foundation"
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERSION_WORDS = (", Version ", " v", " v. ", " ")
_VERSIONED_LICENSES = {
    "Apache": ("Apache License", ("1.1", "2.0")),
    "Artistic": ("Artistic License", ("1.0", "2.0")),
    "BSL": ("Boost Software License", ("1.0",)),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GFDL": ("GNU Free Documentation License", _GFDL_VERSIONS),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any *person obtaining* a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "Apache-2.0": [
        'Licensed under the *Apache License, Version 2.0* (the "License"); you may not use this '
        "file except in compliance with the License.",
        "*www.apache.org/licenses/LICENSE-2.0*",
    ],
    "Artistic-1.0": [
        "The intent of this document is to state the conditions under which a Package may be "
        "copied, such that the Copyright Holder maintains some semblance of artistic control over "
        "the development of the package",
    ],
    "Artistic-2.0": [
        "This license establishes the terms under which a given free software Package may be "
        "copied, modified, distributed, and/or redistributed.",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to *endorse or promote* products derived from this software "
        "without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the *Mozilla Public License Version 1.1* (the "
        '"License"); you may not use this file except in compliance with the License.',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*.",
    ],
    **{
        spdx_id: [
            _GNU_HEADING.format(name=name, version=version, date=date),
            *(
                _GNU_GRANT.format(name=name, version=version, ending=end)
                for end in (" of", ", or")
            ),
        ]
        for spdx_id, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"GFDL-{version}": [_GFDL_GRANT.format(version=version)]
        for version in _GFDL_VERSIONS
    },
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions",
    ],
}

NAMES: dict[str, list[str]] = {
    "MIT": ["the MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    **{
        f"{family}-{version}": [
            f"{name}{separator}{version}" for separator in _VERSION_WORDS
        ]
        for family, (name, versions) in _VERSIONED_LICENSES.items()
        for version in versions
    },
    **{
        spdx_id: [f"{name}, version {version}", f"{name} v{version}"]
        for spdx_id, (name, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {terms} {version}",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# Template for the one-line license declaration used in source files.
SPDX_TAG = "SPDX-License-Identifier: {license}"
