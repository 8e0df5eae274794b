"""Templates for common licence texts and notices. Matching ignores case and punctuation."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled licence text. ``verbatim`` templates require an exact word match; others allow gaps and edits."""

    label: str
    text: str
    verbatim: bool = False


# Short references to a licence.
LICENSE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", verbatim=True),
    LicenseTemplate("apache-2", "apache license version 2", verbatim=True),
    LicenseTemplate("cc-by-nc", "cc by nc", verbatim=True),
)
EXTRA_LICENSE_PHRASES = (
    LicenseTemplate("cc-by-sa", "cc by sa", verbatim=True),
    LicenseTemplate("cc-by-nd", "cc by nd", verbatim=True),
    LicenseTemplate("cc-by", "cc by 4 0", verbatim=True),
    LicenseTemplate("cc0", "cc0 1 0", verbatim=True),
    LicenseTemplate("gpl-2", "gnu general public license version 2", verbatim=True),
    LicenseTemplate("gpl-3", "gnu general public license version 3", verbatim=True),
    LicenseTemplate("lgpl", "gnu lesser general public license", verbatim=True),
    LicenseTemplate("agpl", "gnu affero general public license", verbatim=True),
    LicenseTemplate("mpl-2", "mozilla public license version 2", verbatim=True),
    LicenseTemplate("all-rights-reserved", "all rights reserved", verbatim=True),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The software is provided
"as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the software or the use or other dealings in the software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. The software is provided "as
is" and the author disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of this software.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} This software is provided by the copyright holders and contributors "as is" and any express
or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "as is" basis,
without warranties or conditions of any kind, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but without any warranty; without even the
implied warranty of merchantability or fitness for a particular purpose. See the GNU {kind} Public License for more
details.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

# Licence texts and standard file headers.
LICENSE_TEXTS = (
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("bsd-2-clause", _BSD.format(third_clause="")),
    LicenseTemplate("bsd-3-clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    LicenseTemplate("apache-2", _APACHE),
    LicenseTemplate("gpl-2", _GNU.format(kind="General", version="2")),
    LicenseTemplate("gpl-3", _GNU.format(kind="General", version="3")),
    LicenseTemplate("lgpl", _GNU.format(kind="Lesser General", version="3")),
    LicenseTemplate("agpl", _GNU.format(kind="Affero General", version="3")),
    LicenseTemplate("mpl-2", _MOZILLA),
    LicenseTemplate("unlicense", _UNLICENSE),
)

TEMPLATES = (*LICENSE_PHRASES, *EXTRA_LICENSE_PHRASES, *LICENSE_TEXTS)
