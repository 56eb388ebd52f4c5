"""Default templates for the licence scan, as (label, text) pairs."""

from collections.abc import Iterator

# Phrases that must match in full, as consecutive words.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# GNU licence names and versions, and the standard notice they share.
_GNU_LICENCES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}
_GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of
    the {name} as published by the Free Software Foundation"""
_GNU_VERSION_TEMPLATE = (
    "either version {version} of the License, or (at your option) any later version."
)

# The six Creative Commons licences.
_CREATIVE_COMMONS_LICENCES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Common licences to detect by their SPDX identifier.
_SPDX_IDENTIFIERS = """0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-1.0 EPL-2.0
    EUPL-1.2 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib""".split()


def _generate_gnu_notices() -> Iterator[tuple[str, str]]:
    for family, (name, versions) in _GNU_LICENCES.items():
        notice = _GNU_NOTICE_TEMPLATE.format(name=name)
        yield from ((family, name), (family, notice))
        for version in versions:
            label = f"{family}-{float(version)}"
            yield label, f"{name}, version {version}"
            yield label, f"{notice}, {_GNU_VERSION_TEMPLATE.format(version=version)}"


def _generate_creative_commons_notices() -> Iterator[tuple[str, str]]:
    for terms, name in _CREATIVE_COMMONS_LICENCES.items():
        yield f"cc-{terms}-4.0", f"Creative Commons {name} 4.0"
        yield f"cc-{terms}-3.0", f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} 3.0"
        yield from (
            (f"cc-{terms}-{version}", f"CC {terms} {version}")
            for version in ("3.0", "4.0")
        )


# Standard notices of common public licences, and short statements that reference them by name.
NOTICES = (
    *_generate_gnu_notices(),
    *_generate_creative_commons_notices(),
    *[(name.lower(), f"SPDX-License-Identifier: {name}") for name in _SPDX_IDENTIFIERS],
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    ),
    ("cc0-1.0", "CC0 1.0 Universal"),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("mit", "under the MIT License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source code
        form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)
