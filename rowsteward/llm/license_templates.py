"""Default license notice templates, using the published wording of each license."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Template:
    """One variant of a license notice.

    Templates in the same ``family`` are so similar that a passage is attributed only to the best match.

    ``terms`` is one of public_domain, permissive, copyleft, non_commercial or reserved. A match may differ from the
    template anywhere except in the ``required`` phrases (three or more words each), such as the version phrase.
    """

    license: str
    family: str
    terms: str
    text: str
    required: tuple[str, ...] = ()


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Code, name and terms of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "reserved"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "reserved"),
)

_NOTICE_TEMPLATES = (
    Template("MIT", "MIT", "permissive", _MIT_GRANT),
    Template("MIT", "MIT", "permissive", "Released under the MIT License."),
    Template("MIT", "MIT", "permissive", "Licensed under the MIT License."),
    Template("ISC", "ISC", "permissive", _ISC_GRANT),
    Template(
        "BSD-2-Clause",
        "BSD",
        "permissive",
        _BSD_CONDITIONS + " THIS SOFTWARE IS PROVIDED",
    ),
    Template(
        "BSD-3-Clause", "BSD", "permissive", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"
    ),
    Template(
        "Apache-2.0",
        "Apache",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        ("Version 2.0",),
    ),
    Template("MPL-2.0", "MPL", "copyleft", _MPL_NOTICE, ("v. 2.0",)),
    Template(
        "Unlicense",
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "CC0-1.0", "CC0", "public_domain", "CC0 1.0 Universal Public Domain Dedication"
    ),
    Template("All-Rights-Reserved", "reserved", "reserved", "All rights reserved."),
    *(
        Template(
            identifier, "GNU", "copyleft", notice_text, (f"GNU {name}", version_phrase)
        )
        for identifier, name, version in _GNU_LICENSES
        for notice_text, version_phrase in (
            (
                _GNU_NOTICE.format(name=name, version=version),
                f"either version {version}",
            ),
            (
                f"licensed under the GNU {name}, version {version}",
                f"License, version {version}",
            ),
        )
    ),
    *(
        Template(
            f"CC-{code}-4.0",
            "CC",
            terms,
            notice_format.format(version_phrase),
            (version_phrase,),
        )
        for code, name, terms in _CREATIVE_COMMONS_LICENSES
        for notice_format, version_phrase in (
            ("Licensed under {}", f"CC {code} 4.0"),
            ("Creative {} International License", f"Commons {name} 4.0"),
        )
    ),
)

# Source files often declare their license with only an SPDX identifier.
_SPDX_TEMPLATES = {
    notice.license: replace(notice, text=tag, required=(tag,))
    for notice in _NOTICE_TEMPLATES
    if notice.family != "reserved"
    for tag in [f"SPDX-License-Identifier: {notice.license}"]
}

TEMPLATES = (*_NOTICE_TEMPLATES, *_SPDX_TEMPLATES.values())
