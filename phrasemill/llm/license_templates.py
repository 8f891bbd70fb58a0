"""Templates for the standard grant text and names of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a ``license``. Licenses in the same ``family`` have very similar text."""

    license: str
    family: str
    text: str


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names are SPDX identifiers.
TEMPLATES = (
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "Apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate("BSD-2-Clause", "BSD", "BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", "BSD", _BSD_TERMS),
    LicenseTemplate("BSD-3-Clause", "BSD", "BSD 3-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD", _BSD_TERMS + _BSD_THIRD_CLAUSE),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate("MPL-2.0", "MPL", "Mozilla Public License Version 2.0"),
    LicenseTemplate("MPL-2.0", "MPL", "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
    *(
        LicenseTemplate(spdx_id, "GNU", text.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for text in ("{name}, version {version}", _GNU_GRANT)
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", "CC", f"{text} {version}")
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for text in (f"CC {code}", f"Creative Commons {name}")
    ),
)
