"""License detection templates: short identifying phrases and standard license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license. A ``phrase`` must match word for word; others allow edits."""

    label: str
    text: str
    phrase: bool = False


# The most common one-line license references.
BASE_PHRASES = (
    Template("mit", "under the MIT license", phrase=True),
    Template("apache-2", "Apache License, Version 2", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
)

_EXTRA_PHRASES = {
    "agpl-3": [
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": ["under the Apache 2.0 license", "SPDX-License-Identifier: Apache-2"],
    "bsd-2": ["BSD 2-Clause"],
    "bsd-3": ["BSD 3-Clause"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3",
    ],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl-2": ["Mozilla Public License, version 2", "SPDX-License-Identifier: MPL-2"],
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_GNU = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This {work} is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, text, phrase=True)
        for label, texts in _EXTRA_PHRASES.items()
        for text in texts
    ),
    Template("mit", _MIT),
    Template("apache-2", _APACHE),
    Template("bsd-2", _BSD_TWO_CLAUSES),
    Template("bsd-3", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    Template("isc", _ISC),
    Template("gpl-2", _GNU.format(work="program", name="General", version="2")),
    Template("gpl-3", _GNU.format(work="program", name="General", version="3")),
    Template(
        "lgpl-2.1", _GNU.format(work="library", name="Lesser General", version="2.1")
    ),
    Template("lgpl-3", _GNU.format(work="library", name="Lesser General", version="3")),
    Template("agpl-3", _GNU.format(work="program", name="Affero General", version="3")),
    Template("mpl-2", _MOZILLA),
    Template("unlicense", _UNLICENSE),
)
