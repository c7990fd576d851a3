"""Signatures of licences, as they read once a text is cut into lower-case words joined by one space.

Each line of a group holds a label, a keyword that every match contains (the
pattern is tried only where it occurs), and a regular expression. Groups stand in order of priority: a tag
says more than a web address, that more than a sentence of the licence, and that
more than its name.
"""

TAG = "spdx license identifier "

#: Identifiers that follow the words "SPDX-License-Identifier".
TAGS = """
0bsd afl-3.0 agpl-1.0 agpl-3.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0 blueoak-1.0.0 bsd-1-clause
bsd-2-clause bsd-3-clause bsd-4-clause bsl-1.0 busl-1.1 cc-by-1.0 cc-by-2.0 cc-by-2.5 cc-by-3.0 cc-by-4.0
cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-3.0 cc-by-nc-nd-4.0 cc-by-nc-sa-3.0 cc-by-nc-sa-4.0 cc-by-nd-3.0 cc-by-nd-4.0
cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cecill-b cecill-c cpal-1.0 cpl-1.0 ecl-2.0 epl-1.0
epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 hpnd icu ijg ipl-1.0 isc lgpl-2.0 lgpl-2.1
lgpl-3.0 libpng lppl-1.3c mit mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0
php-3.01 postgresql psf-2.0 python-2.0 qpl-1.0 ruby sspl-1.0 unicode-dfs-2016 unlicense upl-1.0 vim w3c wtfpl x11 zlib
zpl-2.1
""".split()

ADDRESSES = """
mit | opensource | opensource org licenses? mit( license)?
apache | apache org | apache org licenses license( 2 0)?
gpl | gnu org | gnu org (licenses|copyleft) gpl( [23] 0)?
lgpl | gnu org | gnu org (licenses|copyleft) (lgpl|lesser)( [23] [01])?
agpl | gnu org | gnu org licenses agpl( 3 0)?
gfdl | gnu org | gnu org (licenses|copyleft) fdl( 1 [23])?
bsd | opensource | opensource org licenses? bsd( license| [234] clause)?
isc | opensource | opensource org licenses? isc( license)?
mpl | mozilla org | mozilla org mpl( 2 0| 1 1)?
epl | eclipse org | eclipse org legal epl( v?[12]0| 2 0)?
boost | boost org | boost org license 1 0( txt)?
unlicense | unlicense org | unlicense org
cc-by | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-sa | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nc | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
wtfpl | wtfpl | wtfpl net
ofl | scripts sil | scripts sil org ofl
zlib | zlib net | zlib net zlib license
php | php net | php net license 3 01
odbl | opendatacommons | opendatacommons org licenses odbl
"""

SENTENCES = """
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | without restriction | deal in the software without restriction
mit | substantial portions | shall be included in all copies or substantial portions of the software
mit | mit | (released|licensed|distributed|available|published) under (the )?(terms of the )?mit( style)?( license)?
mit | expat | (released|licensed|distributed|available|published) under (the )?(terms of the )?expat( style)?( license)?
apache | apache | (released|licensed|distributed|available) under (the )?(terms of the )?apache( software)?( license)?( version)?( 2 0)?
apache | this file except | you may not use this file except in compliance with the license
gpl | redistribute it and | redistribute it and or modify it under the terms of the gnu general public license( version [123])?
gpl | general public | licensed under (the )?(terms of the )?(gnu )?general public license( version [123]( 0)?)?
gpl | gpl | (released|licensed|distributed|available) under (the )?(terms of the )?(gnu )?gpl( ?v?[23]( 0)?)?
gpl | any later version | either version [123] of the license or at your option any later version
lgpl | lesser | under the terms of the gnu lesser general public license( version [23]( [01])?)?
lgpl | library general | under the terms of the gnu library general public license( version 2)?
lgpl | lgpl | (released|licensed|distributed|available) under (the )?(gnu )?lgpl( ?v?[23]( [01])?)?
agpl | affero | under the terms of the gnu affero general public license( version 3)?
agpl | agpl | (released|licensed|distributed|available) under (the )?(gnu )?agpl( ?v?3( 0)?)?
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd | endorse or promote | may be used to endorse or promote products derived from this software
bsd | bsd | (released|licensed|distributed|available) under (the |a )?(new |modified |simplified |revised |[234] clause )?bsd( style)?( license)?
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc | (released|licensed|distributed|available) under (the )?isc( license)?
mpl | mozilla public | subject to the terms of the mozilla public license( v(ersion)? [12] [01])?
epl | eclipse public | made available under the terms of the eclipse public license( v(ersion)? ?[12] 0)?
cddl | common development | subject to the terms of the common development and distribution license
cpl | common public license | made available under the terms of the common public license
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
boost | boost | distributed under the boost software license( version 1 0)?
artistic | artistic | (released|licensed|distributed|available) under the artistic license( 2 0)?
python | python software | python software foundation license( version 2)?
ruby | ruby s license | (distributed|licensed) under (the )?ruby s license
php | php license | subject to version 3 0?1? ?of the php license
openssl | openssl toolkit | developed by the openssl project for use in the openssl toolkit
sspl | server side public | (licensed|available) under the server side public license
busl | business source | (licensed|available) under the business source license( 1 1)?
elastic | elastic license | (licensed|available) under the elastic license( 2 0)?
eupl | european union public | licensed under the european union public licen[cs]e( v(ersion)? ?1 [12])?
eupl | eupl | licensed under the eupl( v(ersion)? ?1 [12])?
ofl | open font | licensed under the sil open font license( version 1 1)?
gfdl | free documentation | under the terms of the gnu free documentation license( version 1 [123])?
cc0 | cc0 | (released|licensed|available|dedicated) (under|to) (the )?(creative commons )?cc0( 1 0)?
cc0 | waived all copyright | has waived all copyright and related or neighboring rights
cc-by | cc by | (licensed|available|released) under (a )?cc by( [1-4] [05])?
cc-by-sa | cc by sa | (licensed|available|released) under (a )?cc by sa( [1-4] [05])?
cc-by-nc | cc by nc | (licensed|available|released) under (a )?cc by nc( [1-4] [05])?
cc-by-nd | cc by nd | (licensed|available|released) under (a )?cc by nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa | (licensed|available|released) under (a )?cc by nc sa( [1-4] [05])?
cc-by-nc-nd | cc by nc nd | (licensed|available|released) under (a )?cc by nc nd( [1-4] [05])?
public-domain | public domain | (released|placed|dedicated|is) (in|into|to) the public domain
proprietary | all rights reserved | all rights reserved
proprietary | unauthorized | unauthorized (copying|reproduction|distribution|use) (of this (file|document|work) )?(via any medium )?is strictly prohibited
proprietary | may not be reproduced | may not be reproduced (or transmitted )?in any form
proprietary | permission is prohibited | (reproduction|republication|redistribution) without (written )?permission is prohibited
"""

NAMES = """
mit | mit | (the )?mit licen[cs]e
mit | expat | (the )?expat licen[cs]e
apache | apache | apache( software)? licen[cs]e( version)?( [12] [01])?
gpl | general public | (gnu )?general public licen[cs]e( version [123]( 0)?)?
gpl | gpl | gnu gpl( ?v?[123])?
gpl | gplv | gplv[123]
lgpl | lesser general | (gnu )?lesser general public licen[cs]e( version [23]( [01])?)?
lgpl | library general | (gnu )?library general public licen[cs]e
lgpl | lgpl | (gnu )?lgpl( ?v?[23]( [01])?)?
agpl | affero | (gnu )?affero general public licen[cs]e( version 3)?
agpl | agpl | (gnu )?agpl( ?v?3)?
gfdl | free documentation | (gnu )?free documentation licen[cs]e
bsd | bsd | (new |modified |simplified |revised |[0-4] clause )?bsd( [0-4] clause)? licen[cs]e
isc | isc license | isc license
mpl | mozilla public | mozilla public licen[cs]e( version)?( [12] [01])?
epl | eclipse public | eclipse public licen[cs]e( version)?( [12] 0)?
epl | eclipse distribution | eclipse distribution licen[cs]e
cddl | common development | common development and distribution licen[cs]e
cpl | common public | common public licen[cs]e
ipl | ibm public | ibm public licen[cs]e
apsl | apple public | apple public source licen[cs]e
ms-pl | microsoft public | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
boost | boost software | boost software licen[cs]e( version)?( 1 0)?
artistic | artistic | artistic licen[cs]e( 2 0)?
unlicense | unlicense | the unlicense
x11 | x11 | x11 licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
php | php | php licen[cs]e
python | psf | psf licen[cs]e
ruby | ruby license | ruby license
vim | vim license | vim license
w3c | w3c | w3c( software)?( notice and)? licen[cs]e
zpl | zope public | zope public licen[cs]e
qpl | q public | q public licen[cs]e
osl | open software license | open software license( 3 0)?
afl | academic free | academic free licen[cs]e( 3 0)?
ecl | educational community | educational community licen[cs]e( 2 0)?
eupl | european union public | european union public licen[cs]e( 1 [12])?
cecill | cecill | cecill( [bc])? licen[cs]e
upl | universal permissive | universal permissive licen[cs]e
lppl | latex project | latex project public licen[cs]e
mulan | mulan | mulan permissive software licen[cs]e
blueoak | blue oak | blue oak model licen[cs]e
sspl | server side public | server side public licen[cs]e
busl | business source | business source licen[cs]e
elastic | elastic license | elastic license
commons-clause | commons clause | commons clause
ofl | open font | (sil )?open font licen[cs]e
ubuntu-font | ubuntu font | ubuntu font licen[cs]e
odbl | open database | open database licen[cs]e
odc-by | open data commons | open data commons attribution licen[cs]e
ogl | open government | open government licen[cs]e
cc0 | cc0 | cc0( 1 0)?
cc-by | attribution | creative commons attribution( licen[cs]e)?( [1-4] [05])?( international)?
cc-by-sa | creative commons attribution share | creative commons attribution share ?alike( [1-4] [05])?( international)?
cc-by-nc | creative commons attribution non | creative commons attribution non ?commercial( [1-4] [05])?( international)?
cc-by-nd | creative commons attribution no | creative commons attribution no ?deriv(s|atives)( [1-4] [05])?( international)?
cc-by | cc by | cc by [1-4] [05]
cc-by-sa | cc by sa | cc by sa [1-4] [05]
cc-by-nc | cc by nc | cc by nc [1-4] [05]
cc-by-nd | cc by nd | cc by nd [1-4] [05]
cc-by-nc-sa | cc by nc sa | cc by nc sa [1-4] [05]
cc-by-nc-nd | cc by nc nd | cc by nc nd [1-4] [05]
"""


def _group(lines: str, priority: int, score: float) -> list[tuple[str, str, str, int, float]]:
    return [(*map(str.strip, line.split("|", 2)), priority, score) for line in lines.strip().splitlines()]


def license_rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, pattern, priority (lower is stronger) and score of every rule, in order."""
    tags = [(t, TAG, TAG + t.replace("-", " ").replace(".", " ") + "( only| or later)?", 0, 1.0) for t in TAGS]
    return tags + _group(ADDRESSES, 1, 0.95) + _group(SENTENCES, 2, 0.9) + _group(NAMES, 3, 0.7)
