"""License detection rules, in priority order.

Each rule is a label and a regular expression. Patterns match whole words in normalized text (lowercased words joined
by single spaces), so "GPL-3.0" is matched as "gpl 3 0". "license" in a pattern matches both spellings. Labels are
lowercase SPDX identifiers, or the license family name when no version is stated.
"""

from typing import NamedTuple

V = "(version |ver |v ?)?"
OR_LATER = (
    "( of the license)? or( at your option)?( any)? (later|newer|higher)( version)?"
)
BY_FSF = "as published by the free software foundation( either)?"
CC = "creative commons"
NC = "non ?commercial"
ND = "no ?deriv(s|atives|ative works)"
SA = "share ?alike"
WORD_GAP = r"( \S+){0,8}?"


class RuleTier(NamedTuple):
    """Rules of equal priority, with the confidence that a matching text is under the matched license."""

    confidence: float
    rules: list[tuple[str | None, str]]


# Negated license mentions and known false positives. These produce no detections and suppress overlapping matches.
NEGATION_RULES = [
    (
        None,
        r"(not|never|no longer) (licensed|released|distributed|available|published) under( \S+){1,3}",
    ),
    (None, r"(not compatible|incompatible) with the( \S+){1,2}"),
    (None, "not in the public domain"),
    (None, "public domain (name|suffix|registry)(s|es)?"),
    (None, "cc by (e ?mail|fax|post|default|mistake)"),
]

# Excerpts from license texts and standard notices.
LICENSE_TEXT_RULES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    ("x11", "the name of the x consortium shall not be used in advertising"),
    (
        "ncsa",
        "to deal with the software without restriction including without limitation",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "distribute this software for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    (
        "bsd-3-clause",
        f"neither the names? of{WORD_GAP} nor the names of (its|their) contributors may be used",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("json", "the software shall be used for good not evil"),
    ("beerware", "you can buy me a beer in return"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php", "this product includes php software freely available from"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the license you may obtain a copy",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation( asf)? under one or more contributor license",
    ),
    ("apache-2.0", "terms and conditions for use reproduction and distribution"),
    (
        "mpl-2.0",
        f"this source code form is subject to the terms of the mozilla public license {V}2 0",
    ),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        f"the contents of this file are subject to the mozilla public license {V}1 1",
    ),
    (
        "agpl-3.0-or-later",
        f"(gnu )?affero general public license {BY_FSF} {V}3{OR_LATER}",
    ),
    ("agpl-3.0", f"(gnu )?affero general public license {BY_FSF} {V}3"),
    (
        "lgpl-3.0-or-later",
        f"(gnu )?lesser general public license {BY_FSF} {V}3{OR_LATER}",
    ),
    ("lgpl-3.0", f"(gnu )?lesser general public license {BY_FSF} {V}3"),
    (
        "lgpl-2.1-or-later",
        f"(gnu )?lesser general public license {BY_FSF} {V}2 1{OR_LATER}",
    ),
    ("lgpl-2.1", f"(gnu )?lesser general public license {BY_FSF} {V}2 1"),
    (
        "lgpl-2.0-or-later",
        f"(gnu )?library general public license {BY_FSF} {V}2{OR_LATER}",
    ),
    ("gpl-3.0-or-later", f"gnu general public license {BY_FSF} {V}3{OR_LATER}"),
    ("gpl-3.0", f"gnu general public license {BY_FSF} {V}3"),
    ("gpl-2.0-or-later", f"gnu general public license {BY_FSF} {V}2{OR_LATER}"),
    ("gpl-2.0", f"gnu general public license {BY_FSF} {V}2"),
    (
        "gpl-3.0",
        "is a free copyleft license for software and other kinds of works the licenses for most",
    ),
    (
        "agpl-3.0",
        "designed to ensure cooperation with the community in the case of network server software",
    ),
    (
        "gfdl",
        "with no invariant sections( with)? no front cover texts and( with)? no back cover texts",
    ),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    (
        "classpath-exception-2.0",
        "give you permission to link this library with independent modules",
    ),
    ("artistic", "under the same terms as perl( 5)? itself"),
    (
        "ofl-1.1",
        "to any person obtaining a copy of the font software to use study copy merge embed",
    ),
    (
        "unicode",
        "to any person obtaining a copy of( the unicode)? data files and any associated documentation",
    ),
    ("cc0-1.0", "has waived all copyright and related or neighbou?ring rights to"),
    (
        "cc0-1.0",
        "the person who associated a work with this deed has dedicated the work to the public domain",
    ),
    ("gutenberg", "at no cost and with almost no restrictions whatsoever"),
    (
        "public-domain",
        "(is )?a work of the (united states|u s|us)( federal)? government",
    ),
    (
        "proprietary",
        "no part of this (publication|book|work|document|site|website) may be (reproduced|copied)",
    ),
    (
        "proprietary",
        f"unauthori[sz]ed (copying|reproduction|distribution){WORD_GAP} is( strictly)? prohibited",
    ),
    ("proprietary", "may not be published broadcast rewritten or redistributed"),
    (
        "proprietary",
        f"may not be (reproduced|copied){WORD_GAP} without{WORD_GAP} written (permission|consent)",
    ),
]

# License URLs.
URL_RULES = [
    ("cc-by-nc-nd", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org (licenses( old licenses)? lgpl|copyleft lesser)"),
    ("gpl", "gnu org (licenses( old licenses)?|copyleft) gpl"),
    ("gfdl", "gnu org (licenses( old licenses)?|copyleft) fdl"),
    ("mit", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla org( en us)? mpl 2 0"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl net"),
    ("ofl", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons org licenses pddl"),
    ("ogl-uk", "nationalarchives gov uk doc open government license"),
    ("lppl", "latex project org lppl"),
]

# Names and identifiers that specify a version or variant.
VARIANT_RULES = [
    ("agpl-3.0-or-later", f"(gnu )?affero general public license {V}3( 0)?{OR_LATER}"),
    ("agpl-3.0-or-later", f"agpl ?{V}3( 0)?{OR_LATER}"),
    ("agpl-3.0", f"(gnu )?affero general public license {V}3( 0)?"),
    ("agpl-3.0", f"agpl ?{V}3( 0)?"),
    ("agpl-1.0", f"agpl ?{V}1( 0)?"),
    ("lgpl-3.0-or-later", f"(gnu )?lesser general public license {V}3( 0)?{OR_LATER}"),
    ("lgpl-3.0-or-later", f"lgpl ?{V}3( 0)?{OR_LATER}"),
    ("lgpl-3.0", f"(gnu )?lesser general public license {V}3( 0)?"),
    ("lgpl-3.0", f"lgpl ?{V}3( 0)?"),
    ("lgpl-2.1-or-later", f"(gnu )?lesser general public license {V}2 1{OR_LATER}"),
    ("lgpl-2.1-or-later", f"lgpl ?{V}2 1{OR_LATER}"),
    ("lgpl-2.1", f"(gnu )?lesser general public license {V}2 1"),
    ("lgpl-2.1", f"lgpl ?{V}2 1"),
    (
        "lgpl-2.0",
        f"(gnu )?(library|lesser) general public license {V}2( 0)?({OR_LATER})?",
    ),
    ("lgpl-2.0", f"lgpl ?{V}2( 0)?"),
    ("gpl-3.0-or-later", f"(gnu )?general public license {V}3( 0)?{OR_LATER}"),
    ("gpl-3.0-or-later", f"gpl ?{V}3( 0)?{OR_LATER}"),
    ("gpl-3.0", f"(gnu )?general public license {V}3( 0)?"),
    ("gpl-3.0", f"gpl ?{V}3( 0)?"),
    ("gpl-2.0-or-later", f"(gnu )?general public license {V}2( 0)?{OR_LATER}"),
    ("gpl-2.0-or-later", f"gpl ?{V}2( 0)?{OR_LATER}"),
    ("gpl-2.0", f"(gnu )?general public license {V}2( 0)?"),
    ("gpl-2.0", f"gpl ?{V}2( 0)?"),
    ("gpl-1.0", f"(gnu )?general public license {V}1( 0)?"),
    ("gpl-1.0", f"gpl ?{V}1( 0)?"),
    ("gfdl-1.3", f"(gnu )?free documentation license {V}1 3"),
    ("gfdl-1.3", f"gfdl ?{V}1 3"),
    ("gfdl-1.2", f"(gnu )?free documentation license {V}1 2"),
    ("gfdl-1.2", f"gfdl ?{V}1 2"),
    ("gfdl-1.1", f"(gnu )?free documentation license {V}1 1"),
    ("apache-2.0", f"apache( software)? license {V}2( 0)?"),
    ("apache-2.0", f"apache {V}2( 0)? licensed?"),
    ("apache-2.0", "(license|identifier|under) apache 2 0"),
    ("apache-1.1", f"apache( software)? license {V}1 1"),
    ("apache-1.0", f"apache( software)? license {V}1 0"),
    ("mit-0", "mit no attribution( license)?"),
    ("mit-0", "license( identifier)? mit 0"),
    ("mit", "spdx license identifier mit"),
    ("isc", "spdx license identifier isc"),
    ("zlib", "spdx license identifier zlib"),
    ("0bsd", "(zero|0) clause bsd( license)?"),
    ("0bsd", "0bsd"),
    ("bsd-2-clause-patent", "bsd 2 clause( plus)? patent"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-2-clause", "((2|two) clause |simplified |free)bsd license"),
    ("bsd-3-clause-clear", "bsd 3 clause clear"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-3-clause", "((3|three) clause|new|modified|revised) bsd license"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-4-clause", "((4|four) clause|original|old) bsd license"),
    ("mpl-2.0", f"mozilla public license {V}2( 0)?"),
    ("mpl-2.0", f"mpl ?{V}2 0"),
    ("mpl-1.1", f"mozilla public license {V}1 1"),
    ("mpl-1.1", f"mpl ?{V}1 1"),
    ("mpl-1.0", f"mozilla public license {V}1 0"),
    ("epl-2.0", f"eclipse public license {V}2( 0)?"),
    ("epl-2.0", f"epl ?{V}2 0"),
    ("epl-1.0", f"eclipse public license {V}1( 0)?"),
    ("epl-1.0", f"epl ?{V}1 0"),
    ("cddl-1.1", f"cddl ?{V}1 1"),
    ("cddl-1.0", f"cddl ?{V}1 0"),
    ("eupl-1.2", f"european union public license {V}1 2"),
    ("eupl-1.2", f"eupl ?{V}1 2"),
    ("eupl-1.1", f"european union public license {V}1 1"),
    ("eupl-1.1", f"eupl ?{V}1 1"),
    ("artistic-2.0", f"artistic( license)? {V}2 0"),
    ("artistic-1.0", f"artistic( license)? {V}1 0"),
    ("afl-3.0", f"academic free license( afl)? {V}3 0"),
    ("osl-3.0", f"open software license( osl)? {V}3 0"),
    ("ecl-2.0", f"educational community license {V}2 0"),
    ("bsl-1.0", f"boost software license( {V}1 0)?"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl-1.1", f"business source license( {V}1 1)?"),
    ("elastic-2.0", f"elastic license {V}2( 0)?"),
    ("sspl-1.0", f"server side public license( {V}1)?"),
    ("upl-1.0", f"universal permissive license( {V}1 0)?"),
    ("blueoak-1.0.0", "blue oak model license"),
    ("mulanpsl-2.0", f"mulan ?(psl|permissive software license) {V}2( 0)?"),
    ("cecill-2.1", f"cecill {V}2 1"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("lppl-1.3c", f"lppl {V}1 3c"),
    ("ofl-1.1", f"(sil )?open font license {V}1 1"),
    ("ofl-1.1", "ofl 1 1"),
    ("php-3.01", f"php license {V}3 01"),
    ("zpl-2.1", f"zope public license( zpl)? {V}2 1"),
    ("cc-by-nc-nd", f"{CC} attribution {NC} {ND}"),
    ("cc-by-nc-nd", "cc by (nc nd|nd nc)"),
    ("cc-by-nc-sa", f"{CC} attribution {NC} {SA}"),
    ("cc-by-nc-sa", "cc by (nc sa|sa nc)"),
    ("cc-by-nc", f"{CC} attribution {NC}"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", f"{CC} attribution {ND}"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", f"{CC} attribution {SA}"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", f"{CC} attribution( license)? {V}[1-4] [05]"),
    ("cc-by", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "namensnennung nicht ?kommerziell keine bearbeitung(en)?"),
    (
        "cc-by-nc-sa",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung keine bearbeitung(en)?"),
    ("cc-by-sa", "namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nc-nd", "attribution pas d[ ’]utilisation commerciale pas de modification"),
    (
        "cc-by-nc-sa",
        "attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-nd", "attribution pas de modification"),
    ("cc-by-sa", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc-nd",
        "(atribución|reconocimiento) no ?comercial sin ?(obra ?)?derivadas?",
    ),
    ("cc-by-nc-sa", "(atribución|reconocimiento) no ?comercial compartir ?igual"),
    ("cc-by-nc", "(atribución|reconocimiento) no ?comercial"),
    ("cc-by-nd", "(atribución|reconocimiento) sin ?(obra ?)?derivadas?"),
    ("cc-by-sa", "(atribución|reconocimiento) compartir ?igual"),
    ("cc0-1.0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0-1.0", f"{CC} zero"),
    ("odbl-1.0", "open database license"),
    ("odbl-1.0", "odbl"),
    ("odc-by-1.0", "open data commons attribution license"),
    ("odc-by-1.0", "odc by"),
    ("pddl-1.0", "public domain dedication and license"),
    ("cdla-permissive", "(cdla|community data license agreement) permissive"),
    ("cdla-sharing", "(cdla|community data license agreement) sharing"),
    ("ogl-uk-3.0", f"open government license {V}3( 0)?"),
    ("ogl-canada-2.0", "open government license( –)? canada"),
    ("dl-de-by-2.0", "datenlizenz deutschland( –)? namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz deutschland( –)? zero"),
    ("polyform-noncommercial", f"polyform {NC}"),
    ("polyform-small-business", "polyform small business"),
]

# Bare license names. These are weaker evidence because a text can mention a license without being under it.
NAME_RULES = [
    ("agpl", "(gnu )?affero (general public license|gpl)"),
    ("agpl", "agpl"),
    ("lgpl", "(gnu )?(lesser|library) general public license"),
    ("lgpl", "lgpl"),
    ("gpl", "(gnu )?general public license"),
    ("gpl", "(gnu|under|under the|license) gpl"),
    ("gpl", "gpl licensed?"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general( de)? gnu"),
    ("gfdl", "(gnu )?free documentation license"),
    ("gfdl", "gfdl"),
    ("apache", "apache( software)? licensed?"),
    ("mit", "mit( x11| expat| style)? licensed?"),
    ("mit", "expat license"),
    ("mit", "(licensed under|license|licencia) mit"),
    ("x11", "x11 license"),
    ("isc", "isc license"),
    ("bsd", "bsd( style)? licensed?"),
    ("zlib", "zlib( libpng)? license"),
    ("mpl", "mozilla public license"),
    ("npl", "netscape public license"),
    ("epl", "eclipse public license"),
    ("edl", "eclipse distribution license"),
    ("cpl", "common public license"),
    ("cpal", "common public attribution license"),
    ("ipl", "ibm public license"),
    ("cddl", "common development and distribution license"),
    ("eupl", "european union public license"),
    ("eupl", "eupl"),
    ("cecill", "cecill"),
    ("artistic", "(perl|under the) artistic license"),
    ("afl", "academic free license"),
    ("osl", "open software license"),
    ("apsl", "apple public source license"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("nasa", "nasa open source agreement"),
    ("ncsa", "ncsa open source license"),
    ("qpl", "q public license"),
    ("rpl", "reciprocal public license"),
    ("sleepycat", "sleepycat( public)? license"),
    ("psf", "python software foundation license"),
    ("ruby", "ruby license"),
    ("php", "php license"),
    ("postgresql", "postgresql license"),
    ("openssl", "openssl license"),
    ("openldap", "openldap public license"),
    ("vim", "vim license"),
    ("w3c", "w3c (software|document|software and document)( notice and)? license"),
    ("unicode", "unicode( inc)? license"),
    ("lppl", "latex project public license"),
    ("ofl", "open font license"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("beerware", "beer ?ware license"),
    ("hippocratic", "hippocratic license"),
    ("commons-clause", "commons clause license condition"),
    ("openrail", "open ?rail( m)? license"),
    ("ogl-uk", "open government license"),
    ("etalab", "licence ouverte"),
    ("fal", "free art license"),
    ("fal", "licence art libre"),
    ("opl", "open publication license"),
    ("open-game", "open gam(e|ing) license"),
    ("gutenberg", "project gutenberg( tm)? license"),
    ("cc-by", f"{CC} (attribution|namensnennung|atribución|reconocimiento)"),
    ("cc-by", "cc by"),
    ("cc", f"{CC} (license|lizenz)"),
    ("public-domain", "(in|into|to) the public domain"),
    ("public-domain", "gemeinfrei"),
    ("proprietary", "all rights reserved"),
    ("proprietary", "alle rechte vorbehalten"),
    ("proprietary", "tous droits réservés"),
    ("proprietary", "todos los derechos reservados"),
    ("proprietary", "tutti i diritti riservati"),
    ("proprietary", "todos os direitos reservados"),
    ("proprietary", "alle rechten voorbehouden"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "end user license agreement"),
]

RULE_TIERS = (
    RuleTier(0.0, NEGATION_RULES),
    RuleTier(1.0, LICENSE_TEXT_RULES),
    RuleTier(0.9, URL_RULES),
    RuleTier(0.8, VARIANT_RULES),
    RuleTier(0.5, NAME_RULES),
)
