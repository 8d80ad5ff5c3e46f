"""Words by which licences are recognised: short names and notices, and paragraphs of the licences.

Texts are lower-case words and numbers with blanks between them.  A paragraph that several
licences share stands under the one it is best known from.
"""

from __future__ import annotations

# Found whole or not at all.
SHORT_FORMS = [
    *(("cc", f"cc by {rest}") for rest in ("nc", "sa", "nd", "1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc", "under cc by"),
    ("cc", "cc by license"),
    ("cc", "creative commons attribution"),
    ("cc", "creative commons license"),
    ("cc", "creative commons licence"),
    ("cc0", "cc0 1 0"),
    ("cc0", "under cc0"),
    ("cc0", "creative commons zero"),
    ("bsd", "bsd license"),
    ("bsd", "bsd licence"),
    ("bsd", "bsd style license"),
    *(("bsd", f"bsd {n} clause") for n in "0234"),
    *(("bsd", f"{n} clause bsd") for n in ("0", "2", "3", "4", "two", "three", "four")),
    ("mit", "mit licence"),
    ("mit", "mit licensed"),
    ("apache", "apache licence"),
    *(("apache", name) for name in ("under apache 2 0", "apache 2 0 license", "apache 2 0 licence", "apache 2 0 licensed")),
    ("apache", "apache licensed"),
    ("mpl", "mozilla public license"),
    ("mpl", "mozilla public licence"),
    *(("mpl", f"mpl {n}") for n in ("1 1", "2 0")),
    ("gpl", "general public licence"),
    *(("gpl", name) for name in ("gnu gpl", "under the gpl", "gpl license", "gpl v2", "gpl v3", "gpl 2 0", "gpl 3 0")),
    *(("gpl", name) for name in ("under gplv2", "under gplv3")),
    ("lgpl", "lesser general public license"),
    ("lgpl", "library general public license"),
    *(("lgpl", name) for name in ("gnu lgpl", "under the lgpl", "lgpl license", "lgpl v2", "lgpl v3", "lgpl 2 1", "lgpl 3 0")),
    *(("lgpl", name) for name in ("under lgplv2", "under lgplv3")),
    ("agpl", "affero general public license"),
    *(("agpl", name) for name in ("gnu agpl", "under the agpl", "agpl license", "agpl v3", "agpl 3 0", "under agplv3")),
    ("epl", "eclipse public license"),
    *(("epl", name) for name in ("epl license", "epl licence", "under the epl", "epl v1", "epl v2")),
    *(("epl", f"epl {n} license") for n in ("1 0", "2 0")),
    ("cddl", "common development and distribution license"),
    ("eupl", "european union public licence"),
    ("isc", "isc license"),
    ("zlib", "zlib license"),
    ("boost", "boost software license"),
    ("artistic", "artistic license"),
    ("unlicense", "the unlicense"),
]

# Each is scored by its own length and may be altered.
PARAGRAPHS = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
    ),
    (
        "mit",
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or "
        "sell copies of the software and to permit persons to whom the software is furnished to do so",
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
    ),
    (
        "mit",
        "the software is provided as is without warranty of any kind express or implied including but not limited "
        "to the warranties of merchantability fitness for a particular purpose and noninfringement",
    ),
    (
        "mit",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability "
        "whether in an action of contract tort or otherwise arising from out of or in connection with the software "
        "or the use or other dealings in the software",
    ),
    (
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
        "with the license you may obtain a copy of the license at",
    ),
    (
        "apache",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied see "
        "the license for the specific language governing permissions and limitations under the license",
    ),
    (
        "apache",
        "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual "
        "worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare "
        "derivative works of publicly display publicly perform sublicense and distribute the work and such "
        "derivative works in source or object form",
    ),
    (
        "apache",
        "you may reproduce and distribute copies of the work or derivative works thereof in any medium with or "
        "without modifications and in source or object form provided that you meet the following conditions",
    ),
    (
        "apache",
        "unless required by applicable law or agreed to in writing licensor provides the work and each contributor "
        "provides its contributions on an as is basis without warranties or conditions of any kind either express "
        "or implied",
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ),
    (
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the "
        "implied warranty of merchantability or fitness for a particular purpose see the gnu general public "
        "license for more details",
    ),
    ("gpl", "you should have received a copy of the gnu general public license along with this program"),
    (
        "gpl",
        "you may convey verbatim copies of the program s source code as you receive it in any medium provided that "
        "you conspicuously and appropriately publish on each copy an appropriate copyright notice",
    ),
    (
        "gpl",
        "there is no warranty for the program to the extent permitted by applicable law except when otherwise "
        "stated in writing the copyright holders and or other parties provide the program as is without warranty "
        "of any kind either expressed or implied",
    ),
    (
        "lgpl",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
        "general public license as published by the free software foundation",
    ),
    (
        "agpl",
        "if you modify the program your modified version must prominently offer all users interacting with it "
        "remotely through a computer network an opportunity to receive the corresponding source of your version",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
    ),
    (
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
    ),
    (
        "bsd",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ),
    (
        "bsd",
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed",
    ),
    (
        "bsd",
        "in no event shall the copyright holder or contributors be liable for any direct indirect incidental "
        "special exemplary or consequential damages including but not limited to procurement of substitute goods "
        "or services loss of use data or profits or business interruption",
    ),
    (
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
        "was not distributed with this file you can obtain one at",
    ),
    (
        "mpl",
        "all distribution of covered software in source code form including any modifications that you create or "
        "to which you contribute must be under the terms of this license",
    ),
    (
        "mpl",
        "covered software is provided under this license on an as is basis without warranty of any kind either "
        "expressed implied or statutory including without limitation warranties that the covered software is free "
        "of defects merchantable fit for a particular purpose or non infringing",
    ),
    (
        "cc",
        "this work is licensed under a creative commons attribution international license to view a copy of this "
        "license visit",
    ),
    (
        "cc",
        "you must give appropriate credit provide a link to the license and indicate if changes were made you may "
        "do so in any reasonable manner but not in any way that suggests the licensor endorses you or your use",
    ),
    (
        "cc",
        "unless otherwise separately undertaken by the licensor to the extent possible the licensor offers the "
        "licensed material as is and as available and makes no representations or warranties of any kind "
        "concerning the licensed material",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "isc",
        "the software is provided as is and the author disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including commercial applications "
        "and to alter it and redistribute it freely subject to the following restrictions",
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be "
        "held liable for any damages arising from the use of this software",
    ),
    (
        "boost",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license the software to use reproduce display "
        "distribute execute and transmit the software",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify "
        "publish use compile sell or distribute this software",
    ),
]
