"""Text templates for common licenses, labeled by SPDX identifier."""

from collections.abc import Iterable, Iterator
from importlib.resources import files
from itertools import product

# A standalone "All rights reserved" notice, which also precedes many open-source licenses.
PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

# Short notices, plus license and header paragraphs that are often quoted on their own.
_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "Distributed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Distributed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.",
    ),
    (
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    (
        "LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ),
    (
        "AGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    (
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License.",
    ),
    (
        "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
        "License.",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
        "International License.",
    ),
    (PROPRIETARY_LICENSE, "All rights reserved."),
)

_HEADERS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
)

_GNU_TITLES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_ENDINGS = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA.",
)
_CC_TITLES = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
_LEGACY_CC_VERSIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
}

# Detected only by SPDX tag. Without these entries, their tags would match similarly named licenses.
_SPDX_TAG_ONLY_LICENSES = ("MIT-0", "BSD-2-Clause-Patent", "BSD-3-Clause-Clear")


def _generate_gnu_headers() -> Iterator[tuple[str, str]]:
    """Yield all common variants of each GNU header, so licenses differ only by title and version."""
    for (spdx_id, (title, version)), work_type in product(
        _GNU_TITLES.items(), ("program", "library")
    ):
        grant = (
            f"This {work_type} is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version."
        )
        yield spdx_id, grant
        for ending in _GNU_ENDINGS:
            yield spdx_id, (
                f"{grant} This {work_type} is distributed in the hope that it will be useful, but "
                "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
                f"FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details. You should "
                f"have received a copy of the {title} along with this {work_type}. If not, {ending}"
            )


def _generate_license_openings() -> Iterator[tuple[str, str]]:
    """Yield the identifying opening sentence of licenses whose full text is not in `license_texts`."""
    yield "AGPL-3.0", (
        "The GNU Affero General Public License is a free, copyleft license for software and other "
        "kinds of works, specifically designed to ensure cooperation with the community in the "
        "case of network server software."
    )
    for spdx_id, title in _CC_TITLES.items():
        yield spdx_id, (
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by "
            f"the terms and conditions of this Creative Commons {title} 4.0 International Public "
            'License ("Public License").'
        )


def _load_license_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda f: f.name
    ):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


def _generate_legacy_cc_notices() -> Iterator[tuple[str, str]]:
    """Yield the notices for Creative Commons licenses before version 4.0."""
    for (spdx_id, title), (version, scope) in product(
        _CC_TITLES.items(), _LEGACY_CC_VERSIONS.items()
    ):
        terms = spdx_id.removeprefix("CC-").removesuffix("-4.0")
        long_form = f"a Creative Commons {title} {version} {scope} License"
        yield f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}."
        yield f"CC-{terms}-{version}", f"This work is licensed under {long_form}."


def _generate_spdx_tags(spdx_ids: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield the SPDX tags for each license. `-only` and `-or-later` variants map to the base id."""
    for spdx_id in spdx_ids:
        for suffix in ("", "-only", "-or-later") if spdx_id in _GNU_TITLES else ("",):
            yield spdx_id, f"SPDX-License-Identifier: {spdx_id}{suffix}"


_TEXT_TEMPLATES = (
    *_NOTICES,
    *_HEADERS,
    *_generate_gnu_headers(),
    *_generate_license_openings(),
    *_generate_legacy_cc_notices(),
    *_load_license_texts(),
)
_LICENSE_IDS = sorted(
    {spdx_id for spdx_id, _ in _TEXT_TEMPLATES if spdx_id != PROPRIETARY_LICENSE}.union(
        _SPDX_TAG_ONLY_LICENSES
    )
)

TEMPLATES = tuple(dict.fromkeys([*_TEXT_TEMPLATES, *_generate_spdx_tags(_LICENSE_IDS)]))
