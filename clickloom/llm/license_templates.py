"""Notice templates for common licences, labelled with their SPDX identifiers."""

_GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "{title} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)

# Identifier, title, version and the type of work named in the standard notice.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2", "program"),
    ("GPL", "GNU General Public License", "3", "program"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "library"),
    ("LGPL", "GNU Lesser General Public License", "3", "library"),
    ("AGPL", "GNU Affero General Public License", "3", "program"),
)

# Creative Commons licence conditions as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_OTHER_TEMPLATES = (
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "CC0-1.0",
        "Dedicated to the public domain under Creative Commons CC0 1.0 Universal.",
    ),
)

# A bare "All rights reserved". Many licence notices contain one, so any licence takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_templates() -> tuple[tuple[str, str], ...]:
    templates = list(_OTHER_TEMPLATES)
    for family, title, version, work in _GNU_LICENSES:
        license_id = f"{family}-{float(version)}"
        templates.append(
            (license_id, f"Licensed under the {title}, version {version}.")
        )
        templates.append(
            (license_id, _GNU_NOTICE.format(work=work, title=title, version=version))
        )
    for abbreviation, full_name in _CREATIVE_COMMONS:
        license_id = f"CC-{abbreviation}-4.0"
        templates.append((license_id, f"Licensed under CC {abbreviation} 4.0."))
        templates.append(
            (license_id, f"Creative Commons {full_name} 4.0 International License")
        )
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(templates)
    ]
    return (*templates, *spdx_tags, (ALL_RIGHTS_RESERVED, "All rights reserved."))


# (licence id, text) pairs: short and standard notices, plus each licence's SPDX tag.
STANDARD_TEMPLATES = _build_templates()
