"""Wordings by which texts name their license: short notices, file headers and telling passages of the licenses."""

from __future__ import annotations

_GNU = {  # name: (full name, versions, dates of the license texts)
    "GPL": ("GNU General Public License", {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"}),
    "LGPL": ("GNU Lesser General Public License", {"2.1": "February 1999", "3.0": "29 June 2007"}),
    "AGPL": ("GNU Affero General Public License", {"3.0": "19 November 2007"}),
}
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Noncommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def _under(*names: str) -> list[str]:
    return [f"under {article}{name}" for name in names for article in ("", "the ", "a ", "an ", "the terms of the ")]


def _gnu() -> dict[str, list[str]]:
    found = {}
    for short, (full, versions) in _GNU.items():
        found[short] = _under(full, short)
        for version, date in versions.items():
            plain = version.removesuffix(".0")
            spelled = {f"version {plain}", f"version {version}", f"v{plain}", f"v{version}"}
            names = [f"{name} {v}" for name in (full, short) for v in sorted(spelled)]
            published = "as published by the Free Software Foundation"
            found[f"{short}-{version}"] = [
                f"licensed under the {full}, version {plain}",
                *_under(*names, f"{short}v{plain}", f"{short}-{version}", f"{short}-{plain}"),
                f"under the terms of version {plain} of the {full}",
                f"{full} Version {plain}, {date}",
                f"you can redistribute it and/or modify it under the terms of the {full} {published}, "
                f"either version {plain} of the License, or (at your option) any later version",
                f"you can redistribute it and/or modify it under the terms of the {full} {published}, version {plain}",
                f"you can redistribute it and/or modify it under the terms of the {full} version {plain} {published}",
                f"SPDX-License-Identifier: {short}-{version}-only",
                f"SPDX-License-Identifier: {short}-{version}-or-later",
            ]
    return found


def _creative_commons() -> dict[str, list[str]]:
    found = {}
    for short, names in _CREATIVE_COMMONS.items():
        found[f"CC-{short}"] = _under(f"CC {short} license", f"CC-{short} license", *(
            f"Creative Commons {name} License" for name in names))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{version}"] = [f"Licensed under CC {short} {version}", *_under(
                f"CC {short} {version}", f"CC-{short} {version}", f"CC-{short}-{version}",
                *(f"Creative Commons {name} {version}" for name in names),
                *(f"Creative Commons {name} License {version}" for name in names))]
    return found


#: Each license's wordings.  Case and punctuation don't count.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        *_under("Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0",
                "Apache 2", "Apache v2", "Apache Software License 2.0"),
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License",
        "Apache License Version 2.0, January 2004",
    ],
    "Apache": _under("Apache License", "Apache Software License"),
    "Artistic-2.0": _under("Artistic License 2.0", "Artistic License, version 2.0"),
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        *_under("BSD license", "BSD-style license", "new BSD license", "modified BSD license", "simplified BSD license",
                "3-clause BSD license", "2-clause BSD license", "BSD 3-clause", "BSD 2-clause", "BSD-3-Clause", "BSD-2-Clause"),
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "BSL-1.0": [
        *_under("Boost Software License, Version 1.0", "Boost Software License"),
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ],
    "CC0-1.0": [
        *_under("CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"),
        "has waived all copyright and related or neighboring rights to",
    ],
    "EPL-1.0": _under("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0"),
    "EPL-2.0": _under("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0"),
    "GFDL": [
        *_under("GNU Free Documentation License", "GFDL"),
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ],
    "ISC": [
        *_under("ISC license"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MIT": [
        "Released under the MIT License",
        *_under("MIT license", "MIT/X11 license", "Expat license"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        *_under("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0"),
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "Unlicense": [
        *_under("Unlicense"),
        "This is free and unencumbered software released into the public domain",
    ],
    "Zlib": [
        *_under("zlib license", "zlib/libpng license"),
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely",
    ],
    "all rights reserved": ["All rights reserved"],
    **_gnu(),
    **_creative_commons(),
}
NOTICES = {name: list(dict.fromkeys([*wordings, f"SPDX-License-Identifier: {name}"])) if " " not in name else wordings
           for name, wordings in NOTICES.items()}
#: Where one of these words differs, so does the license, however much of the wording is the same.
TELLING = frozenset("affero apache artistic boost bsd eclipse free general gnu lesser mit mozilla mpl".split())
