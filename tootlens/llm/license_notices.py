"""Notices by which texts state their licence, as (licence, notice) pairs."""

#: Names that a text must have where a notice has them; so must version numbers.
NAMES = frozenset("mit apache mozilla bsd isc eclipse boost artistic eupl sil cc0".split())
#: Words that turn the notice of one licence into that of another; a text must have the same ones.
QUALIFIERS = frozenset(
    "lesser affero nc sa nd noncommercial commercial sharealike share noderivatives noderivs derivative derivatives".split()
)

#: Published notice texts; where a licence has a short and a long notice, both are listed.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def gnu_notices() -> list[tuple[str, str]]:
    """Short and long notices of every version of the GNU licences."""
    out = []
    for short, name, versions in (
        ("GPL", "General", ("1", "2", "3")),
        ("LGPL", "Library General", ("2",)),
        ("LGPL", "Lesser General", ("2.1", "3")),
        ("AGPL", "Affero General", ("3",)),
    ):
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            terms = f"under the terms of the GNU {name} Public License"
            change = f"This {'library' if short == 'LGPL' else 'program'} is free software; you can redistribute it and/or modify it"
            out += [
                (label, f"This work is licensed under the GNU {name} Public License, version {version}."),
                (
                    label,
                    f"{change} {terms} as published by the Free Software Foundation; either version {version} of the License, "
                    "or (at your option) any later version.",
                ),
                (label, f"{change} {terms} version {version} as published by the Free Software Foundation."),
            ]
    return out


def creative_commons_notices() -> list[tuple[str, str]]:
    """Notices of every version of the Creative Commons licences, in the spellings that they have had."""
    spellings = {
        "BY": ["Attribution"],
        "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
        "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
        "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
        "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike", "Attribution-Non-Commercial-Share Alike"],
        "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-No Derivative Works"],
    }
    out = []
    for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        for terms, names in spellings.items():
            out.append((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}."))
            out += [(f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.") for name in names]
    return out


OTHERS = [
    ("MIT", "Licensed under the MIT License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("ISC", "Released under the ISC License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD", "Released under the BSD License."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related "
        "or neighboring rights to this work.",
    ),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("EPL-1.0", "Licensed under the Eclipse Public License, Version 1.0."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, Version 2.0."),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License.",
    ),
    (
        "CDDL-1.0",
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
        "\"License\"). You may not use this file except in compliance with the License.",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("EUPL-1.1", "Licensed under the EUPL, Version 1.1 only."),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2 only."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
]

known = {text for _, text in NOTICES}
NOTICES += [notice for notice in (*gnu_notices(), *creative_commons_notices(), *OTHERS) if notice[1] not in known]
