"""Text templates for detecting common licenses: one-line notices, titles and standard passages."""

ALL_RIGHTS_RESERVED = "all-rights-reserved"
UNKNOWN = "unknown"


def _notice_templates(spdx_id: str, *names: str) -> list[str]:
    notices = (
        f"{prefix} under {name}"
        for name in names
        for prefix in ("Licensed", "Released", "This work is licensed")
    )
    return [f"SPDX-License-Identifier: {spdx_id}", *notices]


def _gnu_templates(spdx_id: str, name: str, version: str, date: str) -> list[str]:
    return [
        *_notice_templates(spdx_id, f"the GNU {name} License, version {version}"),
        f"GNU {name} License Version {version}, {date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return _notice_templates(
        f"CC-{code}-4.0",
        f"CC {code} 4.0",
        f"a Creative Commons {name} 4.0 International License",
    )


_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_CC0_TITLE = "CC0 1.0 Universal Public Domain Dedication"
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at"
)

# Templates keyed by SPDX license identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "AGPL-3.0", "Affero General Public", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        *_notice_templates("Apache-2.0", "the Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004",
        _APACHE_HEADER,
    ],
    "BSD-2-Clause": [
        *_notice_templates("BSD-2-Clause", "the BSD 2-Clause License"),
        _BSD_CLAUSES,
    ],
    "BSD-3-Clause": [
        *_notice_templates("BSD-3-Clause", "the BSD 3-Clause License"),
        f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        *_notice_templates("CC0-1.0", "CC0 1.0 Universal"),
        "CC0 1.0 Universal",
        _CC0_TITLE,
    ],
    "GPL-2.0": _gnu_templates("GPL-2.0", "General Public", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GPL-3.0", "General Public", "3", "29 June 2007"),
    "ISC": [*_notice_templates("ISC", "the ISC License"), _ISC_GRANT],
    "LGPL-2.0": _gnu_templates("LGPL-2.0", "Library General Public", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates(
        "LGPL-2.1", "Lesser General Public", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "LGPL-3.0", "Lesser General Public", "3", "29 June 2007"
    ),
    "MIT": [*_notice_templates("MIT", "the MIT License"), "MIT License", _MIT_GRANT],
    "MPL-2.0": [
        *_notice_templates("MPL-2.0", "the Mozilla Public License Version 2.0"),
        _MOZILLA_HEADER,
    ],
    "Unlicense": [
        *_notice_templates("Unlicense", "the Unlicense"),
        "This is free and unencumbered software released into the public domain.",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved.", "Copyright (c) All rights reserved."],
}
