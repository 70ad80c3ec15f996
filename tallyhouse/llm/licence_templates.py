"""Templates for detecting common licences by their standard notices and usual names.

Square brackets mark key phrases, which must match word for word. A template without
brackets is treated as a single key phrase.
"""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    wording: str


def _gnu_templates(label: str, name: str, version: str) -> list[Template]:
    label, short_name = f"{label}-{version}", label.upper()
    notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the [GNU {name} License] "
        f"as published by the Free Software Foundation, either [version {version} of the License], "
        "or (at your option) any later version."
    )
    variants = [
        notice,
        f"[GNU {name} License], [version {version}]",
        f"GNU {name} License v{version}",
        f"under the {short_name}v{version}",
        f"SPDX-License-Identifier: {short_name}-{version}",
    ]
    return [Template(label, variant) for variant in variants]


def _creative_commons_templates(code: str, name: str) -> list[Template]:
    variants = [
        variant
        for version in ("2.0", "2.5", "3.0", "4.0")
        for variant in (
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
            f"creativecommons.org/licenses/{code}/{version}",
        )
    ]
    return [Template(f"cc-{code.lower()}", variant) for variant in variants]


_BSD_CONDITIONS = (
    "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
    "that the following conditions are met: Redistributions of source code [must retain the above copyright notice], "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the"
)

# These three short phrases count as matches wherever they occur in a text.
BASE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

TEMPLATES = (
    *BASE_PHRASES,
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template("mit", "under the terms of the MIT License"),
    Template("mit", "under the MIT Licence"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "Apache License 2.0"),
    Template("apache-2", "Apache 2.0 License"),
    Template("apache-2", "apache.org/licenses/LICENSE-2.0"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd-2-clause", f"{_BSD_CONDITIONS} [distribution. This software is provided]"
    ),
    Template("bsd-2-clause", "BSD-2-Clause"),
    Template("bsd-3-clause", f"{_BSD_CONDITIONS} distribution. [Neither the name] of"),
    Template("bsd-3-clause", "BSD-3-Clause"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee is "
        "hereby granted], provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("isc", "under the ISC License"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    ),
    Template("mpl-2", "[Mozilla Public License] Version [2.0]"),
    Template("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    Template(
        "epl-2", "made available under the terms of the [Eclipse Public License] [2.0]"
    ),
    Template("bsl-1", "Distributed under the [Boost Software License], Version 1.0."),
    *_gnu_templates("gpl", "General Public", "2"),
    *_gnu_templates("gpl", "General Public", "3"),
    *_gnu_templates("lgpl", "Lesser General Public", "2.1"),
    *_gnu_templates("lgpl", "Lesser General Public", "3"),
    *_gnu_templates("agpl", "Affero General Public", "3"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
