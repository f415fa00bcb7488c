"""Licence detection rules for SPDX tags, URLs, licence wording, names and families.

Each rule line holds a label, a keyword and a regular expression. The regex is matched against whole
words of normalised text (lower-cased, with punctuation collapsed to one space), so ``CC-BY 4.0``
becomes ``cc by 4 0``. The keyword is a prefilter: the regex only runs on texts that contain it, or
one of several alternatives written ``a|b``, so every match must contain one. ``{L}`` expands to
either spelling of "licence", and ``{V}`` to an optional "version". Labels follow the SPDX
identifiers where those exist.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Higher ``priority`` wins on overlap; without a ``label`` it only vetoes."""

    label: str | None
    kind: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(kind: str, priority: int, confidence: float, table: str) -> list[Rule]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        keywords = tuple(keywords.replace("{L}", "license|licence").split("|"))
        pattern = pattern.replace("{L}", "licen[sc]e").replace(
            "{V}", "(version |ver |v ?)?"
        )
        label = None if label == "-" else label
        rules.append(Rule(label, kind, priority, confidence, keywords, pattern))
    return rules


# False positives: phrases that resemble a licence grant but are not one.
_VETO_RULES = """
-  under   (not|never|no longer) (licen[sc]ed|released|distributed|available) under (the |an? )?\\S+
-  domain  (not|never|no longer) (in |part of )?(the )?public domain
-  domain  public domain (name|controller|registry)s?
-  zero    creative commons zero tolerance
-  plate|plates  \\S+ {L} plates?
"""

# Machine-readable SPDX-License-Identifier tags.
_SPDX_TAG_RULES = """
0bsd              spdx  spdx {L} identifier 0bsd
agpl-3.0          spdx  spdx {L} identifier agpl 3 0( only| or later)?
apache-1.1        spdx  spdx {L} identifier apache 1 1
apache-2.0        spdx  spdx {L} identifier apache 2 0
artistic-2.0      spdx  spdx {L} identifier artistic 2 0
bsd-2-clause      spdx  spdx {L} identifier bsd 2 clause
bsd-3-clause      spdx  spdx {L} identifier bsd 3 clause
bsd-4-clause      spdx  spdx {L} identifier bsd 4 clause
bsl-1.0           spdx  spdx {L} identifier bsl 1 0
busl-1.1          spdx  spdx {L} identifier busl 1 1
cc0-1.0           spdx  spdx {L} identifier cc0 1 0
cddl              spdx  spdx {L} identifier cddl 1 [01]
epl-1.0           spdx  spdx {L} identifier epl 1 0
epl-2.0           spdx  spdx {L} identifier epl 2 0
eupl              spdx  spdx {L} identifier eupl 1 [012]
gpl-2.0           spdx  spdx {L} identifier gpl 2 0( only| or later)?
gpl-3.0           spdx  spdx {L} identifier gpl 3 0( only| or later)?
isc               spdx  spdx {L} identifier isc
lgpl-2.0          spdx  spdx {L} identifier lgpl 2 0( only| or later)?
lgpl-2.1          spdx  spdx {L} identifier lgpl 2 1( only| or later)?
lgpl-3.0          spdx  spdx {L} identifier lgpl 3 0( only| or later)?
mit               spdx  spdx {L} identifier mit
mit-0             spdx  spdx {L} identifier mit 0
mpl-1.1           spdx  spdx {L} identifier mpl 1 1
mpl-2.0           spdx  spdx {L} identifier mpl 2 0
ofl               spdx  spdx {L} identifier ofl 1 [01]
postgresql        spdx  spdx {L} identifier postgresql
proprietary       spdx  spdx {L} identifier (unlicensed|licenseref proprietary)
unlicense         spdx  spdx {L} identifier unlicense
zlib              spdx  spdx {L} identifier zlib
"""

# URLs of licence texts.
_URL_RULES = """
agpl-3.0          gnu              gnu org licenses agpl( 3 0)?
apache-1.1        apache           apache org licenses license 1 1
apache-2.0        apache           apache org licenses license 2 0
apache-2.0        opensource       opensource org licenses? apache 2 0
bsd-2-clause      opensource       opensource org licenses? bsd 2 clause
bsd-3-clause      opensource       opensource org licenses? bsd 3 clause
bsl-1.0           boost            boost org license 1 0
cc-by             creativecommons  creativecommons org licenses by [1-4] [05]
cc-by-nc          creativecommons  creativecommons org licenses by nc [1-4] [05]
cc-by-nc-nd       creativecommons  creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa       creativecommons  creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd          creativecommons  creativecommons org licenses by nd [1-4] [05]
cc-by-sa          creativecommons  creativecommons org licenses by sa [1-4] [05]
cc0-1.0           creativecommons  creativecommons org publicdomain zero 1 0
epl-1.0           eclipse          eclipse org legal epl v10
epl-2.0           eclipse          eclipse org legal epl (2 0|v20)
gfdl              gnu              gnu org (licenses|copyleft) fdl
gpl-2.0           gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3.0           gnu              gnu org licenses gpl 3 0
isc               opensource       opensource org licenses? isc
lgpl-2.1          gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0          gnu              gnu org licenses lgpl 3 0
mit               opensource       opensource org licenses? mit
mpl-2.0           mozilla          mozilla org (en us )?mpl 2 0
odbl-1.0          opendatacommons  opendatacommons org licenses odbl
odc-by-1.0        opendatacommons  opendatacommons org licenses by
ofl               sil              scripts sil org ofl
pddl-1.0          opendatacommons  opendatacommons org licenses pddl
public-domain     creativecommons  creativecommons org publicdomain mark 1 0
unlicense         unlicense        unlicense org
wtfpl             wtfpl            wtfpl net
"""

# Sentences from the body of a licence, or from its standard notice.
_WORDING_RULES = """
agpl              affero          under the terms of the gnu affero general public {L}
agpl-3.0          interaction     remote network interaction use with the gnu general public {L}
apache-1.1        apache          this product includes software developed by the apache software
apache-2.0        applicable      unless required by applicable law or agreed to in writing software
apache-2.0        reproduction    terms and conditions for use reproduction and distribution
artistic-1.0      semblance       maintains some semblance of artistic control over the development
artistic-2.0      establishes     this {L} establishes the terms under which a given free software
beerware          beer            you think this stuff is worth it you can buy me a beer
blueoak-1.0.0     everyone        gives everyone as much permission to work with this software
bsd               redistribution  redistribution and use in source and binary forms
bsd-3-clause      endorse         neither the names? of (\\S+ ){1,16}may be used to endorse
bsd-4-clause      advertising     all advertising materials mentioning features or use of this
bsl-1.0           organization    free of charge to any person or organization obtaining a copy
busl-1.1          anniversary     on the change date or the fourth anniversary of the first
cc0-1.0           waived          has waived all copyright and related or neighbou?ring rights
curl              hereby          distribute this software for any purpose with or without fee is hereby
elastic-2.0       hosted          provide the software to third parties as a hosted or managed
epl               eclipse         made available under the terms of the eclipse
fsfap             royalty         are permitted in any medium without royalty provided the copyright
fsful             unlimited       the free software foundation gives unlimited permission to copy
gfdl              invariant       with no invariant sections no front cover texts
gpl-2.0           foundation      the gnu general public {L} as (\\S+ ){5}foundation either version 2
gpl-3.0           foundation      the gnu general public {L} as (\\S+ ){5}foundation either version 3
hpnd              supporting      and this permission notice appear in supporting documentation
ijg               jpeg            based in part on the work of the independent jpeg group
isc               permission      permission to use copy modify and or distribute this software
json              evil            the software shall be used for good not evil
lgpl-2.1          lesser          lesser general public {L} as (\\S+ ){6}either version 2 1
lgpl-3.0          lesser          lesser general public {L} as (\\S+ ){6}either version 3
lppl              maintenance     this work has the lppl maintenance status
mit               hereby          permission is hereby granted free of charge to any person obtaining
mit               substantial     shall be included in all copies or substantial portions of the
mpl-1.1           initial         the initial developer of the original code is
mpl-2.0           mpl             if a copy of the mpl was not distributed with this file
ms-pl             governs         this {L} governs use of the accompanying software if you use
ncsa              restriction     to deal with the software without restriction
ofl               font            with reserved font names?
openssl           openssl         this product includes software developed by the openssl project
php               php             this product includes php software freely available from
postgresql        agreement       for any purpose without fee and without a written agreement
python-2.0        psf             this {L} agreement is between the python software foundation psf
sspl-1.0          service         you must make the service source code available via network
unlicense         unencumbered    free and unencumbered software released into the public domain
upl-1.0           condition       subject to the condition set forth below permission is hereby
w3c               w3c             w3c software (and document )?notice and {L}
x11               consortium      the name of the x consortium shall not be used in advertising
zlib              misrepresented  the origin of this software must not be misrepresented
"""

# Names of specific licences or licence versions.
_NAME_RULES = """
0bsd              0bsd|bsd      0bsd|zero clause bsd|bsd zero clause
afl               academic      academic free {L}
agpl              affero        (gnu )?affero (general public {L}|gpl)
agpl-3.0          affero        (gnu )?affero (general public {L}|gpl) {V}3( 0)?
agpl-3.0          agpl|agplv3   agplv3|agpl {V}3( 0)?
apache-1.0        apache        apache (software )?{L} {V}1 0
apache-1.1        apache        apache (software )?{L} {V}1 1
apache-2.0        apache        apache (software )?{L} {V}2( 0)?
apache-2.0        apache        apache {V}2( 0)? {L}d?|under (the )?apache {V}2( 0)?
apsl              apple         apple public source {L}
artistic          artistic      (perl |under the )artistic {L}
artistic-1.0      artistic      (perl |under the )?artistic {L} {V}1 0
artistic-2.0      artistic      (perl |under the )?artistic {L} {V}2 0
beerware          beer|beerware  beer ?ware {L}
bitstream-vera    bitstream     bitstream vera (fonts? )?{L}
blueoak-1.0.0     oak           blue oak model {L}
bsd               bsd           bsd (style |like )?{L}d?
bsd-2-clause      bsd           (2|two) clause bsd( {L})?|bsd (2|two) clause( {L})?
bsd-2-clause      bsd|freebsd   (simplified bsd|freebsd) {L}
bsd-3-clause      bsd           (3|three) clause bsd( {L})?|bsd (3|three) clause( {L})?
bsd-3-clause      bsd           (new|modified|revised) bsd {L}
bsd-3-clause-clear  bsd         clear bsd {L}|bsd 3 clause clear( {L})?
bsd-4-clause      bsd           (4|four) clause bsd( {L})?|bsd 4 clause|original bsd {L}
bsl-1.0           boost         boost software {L}
busl-1.1          business      business source {L}
cal-1.0           autonomy      cryptographic autonomy {L}
cc                commons       creative commons( {L})?
cc-by             cc            cc by [1-4] [05]|under (an? |the )?cc by
cc-by             commons       creative commons attribution
cc-by-nc          cc            (under (an? |the )?)?cc by nc( [1-4] [05])?
cc-by-nc          attribution   (creative commons )?attribution non ?commercial
cc-by-nc-nd       cc            (under (an? |the )?)?cc by nc nd( [1-4] [05])?
cc-by-nc-nd       attribution   (creative commons )?attribution non ?commercial no ?deriv(ative)?s?
cc-by-nc-sa       cc            (under (an? |the )?)?cc by nc sa( [1-4] [05])?
cc-by-nc-sa       attribution   (creative commons )?attribution non ?commercial share ?alike
cc-by-nd          cc            (under (an? |the )?)?cc by nd( [1-4] [05])?
cc-by-nd          attribution   (creative commons )?attribution no ?deriv(ative)?s?
cc-by-sa          cc            (under (an? |the )?)?cc by sa( [1-4] [05])?
cc-by-sa          attribution   (creative commons )?attribution share ?alike
cc0-1.0           cc0           (creative commons )?cc0( 1 0)?( universal)?
cc0-1.0           zero          (creative commons|cc) zero
cddl              distribution  common development and distribution {L}
cddl              cddl          cddl {V}1( [01])?|under the cddl
cdla-permissive   permissive    (cdla|community data {L} agreement) permissive
cdla-sharing      sharing       (cdla|community data {L} agreement) sharing
cecill            cecill        cecill( [bc])? (free software )?{L}|{L} cecill
commons-clause    commons       commons clause {L} condition
cpal-1.0          attribution   common public attribution {L}
cpl-1.0           common        common public {L}
cpol              project       code project open {L}
dl-de-by-2.0      datenlizenz   datenlizenz deutschland namensnennung
ecl-2.0           educational   educational community {L}
edl-1.0           eclipse       eclipse distribution {L}
efl               eiffel        eiffel forum {L}
elastic-2.0       elastic       elastic {L} {V}2( 0)?
epl               eclipse       eclipse public {L}
epl-1.0           eclipse|epl   (eclipse public {L}|epl) {V}1 0
epl-2.0           eclipse|epl   (eclipse public {L}|epl) {V}2 0
erlpl-1.1         erlang        erlang public {L}
etalab-2.0        ouverte       {L} ouverte( etalab)?
eupl              european      european union public {L}
eupl              eupl          eupl {V}1 [012]|under the eupl
fal               art           free art {L}|{L} art libre
fsl               functional    functional source {L}
ftl               freetype      freetype (project )?{L}
gfdl              documentation  (gnu )?free documentation {L}
gfdl              gfdl|fdl      gnu fdl|gfdl {V}1 [123]|under the gfdl
gpl               gpl           gnu gpl|under the gpl|gpl {L}d?
gpl-1.0           general       (gnu )?general public {L} {V}1( 0)?
gpl-2.0           general       (gnu )?general public {L} (gpl )?{V}2( 0)?
gpl-2.0           general       version 2 of the gnu general public {L}
gpl-2.0           gpl|gplv2|gpl2  gplv?2|(gnu |under the )?gpl {V}2( 0)?
gpl-3.0           general       (gnu )?general public {L} (gpl )?{V}3( 0)?
gpl-3.0           general       version 3 of the gnu general public {L}
gpl-3.0           gpl|gplv3|gpl3  gplv?3|(gnu |under the )?gpl {V}3( 0)?
hippocratic       hippocratic   hippocratic {L}
hpnd              historical    historical permission notice and disclaimer
icu               icu           icu {L}
imagemagick       imagemagick   imagemagick {L}
ipa               ipa           ipa font {L}
ipl-1.0           ibm           ibm public {L}
isc               isc           isc {L}d?
lgpl              lesser|library  (gnu )?(lesser|library) (general public {L}|gpl)
lgpl              lgpl          gnu lgpl|under the lgpl|lgpl {L}d?
lgpl-2.0          library       (gnu )?library general public {L} {V}2( 0)?
lgpl-2.1          lesser        (gnu )?lesser general public {L} (lgpl )?{V}2 1
lgpl-2.1          lgpl|lgplv2   lgplv2 1|(gnu |under the )?lgpl {V}2 1
lgpl-3.0          lesser        (gnu )?lesser general public {L} (lgpl )?{V}3( 0)?
lgpl-3.0          lgpl|lgplv3   lgplv3|(gnu |under the )?lgpl {V}3( 0)?
libpng            libpng        libpng {L}
lpl               lucent        lucent public {L}
lppl              latex         latex project public {L}
miros             miros         miros {L}
mit               expat         expat {L}
mit               mit           mit licence|mit licen[sc]ed|{L}d under (the )?mit
mit-0             attribution   mit no attribution( {L})?
mpl               mozilla       mozilla public {L}
mpl-1.1           mozilla|mpl   (mozilla public {L}|mpl) {V}1 1
mpl-2.0           mozilla|mpl   (mozilla public {L}|mpl) {V}2 0
ms-pl             microsoft     microsoft public {L}
ms-rl             microsoft     microsoft reciprocal {L}
mulanpsl          mulan         mulan (permissive software {L}|psl)
nasa-1.3          nasa          nasa open source agreement
ncsa              ncsa          ncsa open source {L}
nlod              norwegian     norwegian {L} for open government data
npl               netscape      netscape public {L}
odbl-1.0          database      open database {L}
odbl-1.0          odbl          odbl {V}1 0|under the odbl
odc-by-1.0        commons       open data commons attribution {L}
ofl               font          (sil )?open font {L}
ogl               government    open government {L}
oldap             openldap      openldap public {L}
openrail          openrail|rail  open ?rail( m)? {L}
openssl           openssl       openssl {L}
opubl-1.0         publication   open publication {L}
osl               software      open software {L}
parity            parity        parity public {L}
pddl-1.0          dedication    public domain dedication and {L}
php               php           php {L}
polyform          polyform      polyform (noncommercial|small business|shield|strict) {L}
postgresql        postgresql    postgresql {L}
prosperity        prosperity    prosperity public {L}
python-2.0        python|psf    (python software foundation|psf) {L}
qpl-1.0           q             q public {L}
rpl               reciprocal    reciprocal public {L}
ruby              ruby          ruby (s )?{L}|same terms as ruby( itself)?
sissl             sun           sun industry standards source {L}
sleepycat         sleepycat     sleepycat {L}
spl-1.0           sun           sun public {L}
sspl-1.0          server        server side public {L}
ubuntu-font-1.0   ubuntu        ubuntu font {L}
unicode           unicode       unicode (inc )?{L}( agreement)?
unlicense         unlicense     the unlicense
upl-1.0           universal     universal permissive {L}
vim               vim           vim {L}
wtfpl             wtfpl         wtfpl
wxwindows         wxwindows     wxwindows library {L}
x11               x11           (mit )?x11 {L}
zlib              zlib          zlib (libpng )?{L}
zpl               zope          zope public {L}
"""

# Rights notices that do not name a licence.
_NOTICE_RULES = """
all-rights-reserved  reserved       all rights reserved
all-rights-reserved  vorbehalten    alle rechte vorbehalten
all-rights-reserved  droits         tous droits r(é|e)serv(é|e)s
all-rights-reserved  reservados     todos (los derechos|os direitos) reservados
all-rights-reserved  riservati      tutti i diritti riservati
all-rights-reserved  voorbehouden   alle rechten voorbehouden
no-ai-training       train          (may|must) not be used to train (ai|artificial|machine)
no-ai-training       mining         including (those|rights) for text and data mining
no-redistribution    redistributed  may not be (\\S+ ){0,5}redistributed
no-redistribution    reproduced     no part of this \\S+ may be reproduced
non-commercial       only           for (personal (and )?)?non ?commercial (use|purposes) only
proprietary          confidential   proprietary and confidential|confidential and proprietary
proprietary          prohibited     unauthori[sz]ed (copying|reproduction) (\\S+ ){1,8}prohibited
proprietary          agreement      end user {L} agreement
public-domain        domain         (released into|dedicated to|placed in|is in) the public domain
public-domain        gemeinfrei     (dieses werk|dieser text) ist gemeinfrei
"""

# Fallbacks for the three most common licence families; any more specific match overrides them.
FAMILY_KIND = "family"
_FAMILY_RULES = """
mit     license  mit license
apache  license  apache license
gpl     license  general public license
"""

RULES = (
    *parse_rules("veto", 70, 0.0, _VETO_RULES),
    *parse_rules("tag", 60, 0.99, _SPDX_TAG_RULES),
    *parse_rules("address", 50, 0.95, _URL_RULES),
    *parse_rules("wording", 40, 0.9, _WORDING_RULES),
    *parse_rules("name", 40, 0.85, _NAME_RULES),
    *parse_rules("notice", 20, 0.7, _NOTICE_RULES),
    *parse_rules(FAMILY_KIND, 10, 0.6, _FAMILY_RULES),
)
