"""Text templates for common licences and licence notices, by SPDX identifier.

Words in braces are required for a match, because they distinguish a licence from similar ones.
"""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must {reproduce} the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU %s Public
    License as published by the Free Software Foundation, either version {%s} of the License, or (at
    your option) any {later} version."""

TEMPLATES = (
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Licensed under the {MIT} License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or {sell} copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for {any} purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    ("BSD-2-Clause", _BSD_TERMS),
    (
        "BSD-3-Clause",
        _BSD_TERMS
        + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to {endorse} or promote products derived from this software without specific prior
        written permission.""",
    ),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}."),
    (
        "Apache-2.0",
        """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}.",
    ),
    ("GPL-2.0-only", "licensed under the {GNU General} Public License, version {2}."),
    ("GPL-3.0-only", "licensed under the {GNU General} Public License, version {3}."),
    (
        "LGPL-2.1-only",
        "licensed under the GNU {Lesser General} Public License, version {2.1}.",
    ),
    (
        "LGPL-3.0-only",
        "licensed under the GNU {Lesser General} Public License, version {3}.",
    ),
    (
        "AGPL-3.0-only",
        "licensed under the GNU {Affero General} Public License, version {3}.",
    ),
    ("GPL-2.0-or-later", _GNU_NOTICE % ("{General}", "2")),
    ("GPL-3.0-or-later", _GNU_NOTICE % ("{General}", "3")),
    ("LGPL-2.1-or-later", _GNU_NOTICE % ("{Lesser General}", "2.1")),
    ("LGPL-3.0-or-later", _GNU_NOTICE % ("{Lesser General}", "3")),
    ("AGPL-3.0-or-later", _GNU_NOTICE % ("{Affero General}", "3")),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-ND-4.0", "Licensed under {CC BY-ND 4.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-NC-SA-4.0", "Licensed under {CC BY-NC-SA 4.0}."),
    ("CC-BY-NC-ND-4.0", "Licensed under {CC BY-NC-ND 4.0}."),
    ("CC0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    (
        "Unlicense",
        "This is free and {unencumbered} software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}."),
)
