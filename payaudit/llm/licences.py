"""Finding licences in texts from the sentences that grant them.

A licence is recognised in two steps. Each sentence, in a normal form without case, punctuation and
spacing, is looked up among known licence sentences and becomes an identifier. The identifiers of a
document, in order, are then matched against rules, the most specific first; a rule names the
identifiers that must follow each other for its licence. Identifiers that a rule has matched are no
longer there for later rules, so a long licence isn't taken for a shorter one too. Sentences in between that are not known
licence text don't break a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.llm import text as T

_FREE = r"under the terms of (version \d( \d)? of )?the gnu {} as published by the free software foundation"
_LATER = r"either version {} of the licen[cs]e or at your option any later version"
_GPL, _LGPL, _AGPL = r"general public licen[cs]e", r"(lesser|library) general public licen[cs]e", r"affero general public licen[cs]e"


def _gnu(name: str, short: str, version: str) -> str:
    return rf"(?<!lesser )(?<!library )(?<!affero )({name}|{short})( {short})?( version | v ?| ?v| ){version}"


# A short notice puts a work under the licences that it names after these words, unless it says not.
_GRANTED = r"(released|licen[cs]ed|distributed|available|provided|published|covered)( \w+)? under"
NOTICE, DENIAL = rf"(?:^| )(?:{_GRANTED}|licen[cs]e is) (.*)", rf"(^| )(not|never|no longer)( \w+)? {_GRANTED}"
_LICENCE_LINE = r"(?im)^[^a-z0-9\n]*licen[cs]e[ \t]*:[ \t]*([^\r\n]*)"

# Identifier and normal form of the names in notices. A notice can name several.
NAMES = [
    ("mit-notice", r"mit|expat"),
    ("isc-notice", r"isc"),
    ("zlib-notice", r"zlib"),
    ("apache-2-notice", r"apache( software)?( licen[cs]e)?( version| v)? ?(2|v2)"),
    ("agpl-3-notice", r"(affero general public licen[cs]e|agpl)( agpl)?( version | v ?| ?v| )3"),
    ("lgpl-2.1-notice", r"((lesser|library) general public licen[cs]e|lgpl)( lgpl)?( version | v ?| ?v| )2 1"),
    ("lgpl-3-notice", r"((lesser|library) general public licen[cs]e|lgpl)( lgpl)?( version | v ?| ?v| )3"),
    ("gpl-3-notice", _gnu(_GPL, "gpl", "3")),
    ("gpl-2-notice", _gnu(_GPL, "gpl", "2")),
    ("mpl-2-notice", r"(mozilla public licen[cs]e|mpl)( version| v)? ?2 0"),
    ("epl-2-notice", r"(eclipse public licen[cs]e|epl)( version| v)? ?(2|v2) 0"),
    ("epl-1-notice", r"(eclipse public licen[cs]e|epl)( version| v)? ?(1|v1) 0"),
    ("bsd-3-notice", r"bsd 3 clause|3 clause bsd|new bsd|modified bsd"),
    ("bsd-2-notice", r"bsd 2 clause|2 clause bsd|simplified bsd"),
    ("cc-by-nc-4-notice", r"cc by nc 4 0|creative commons attribution non ?commercial 4 0"),
    ("cc-by-sa-4-notice", r"cc by sa 4 0|creative commons attribution share ?alike 4 0"),
    ("cc-by-4-notice", r"cc by 4 0|creative commons attribution 4 0"),
    ("unlicense-notice", r"unlicen[cs]e"),
    ("cc0-notice", r"cc0|creative commons zero"),
]

# Identifier and normal form of each known sentence, the first that fits counts. A form is a regular
# expression; further words may follow, unless it ends in $.
SENTENCES = [
    ("mit-title", r"(the )?mit licen[cs]e( mit)?$"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-condition", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc-grant", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-2-title", r"apache licen[cs]e version 2 0( january 2004)?"),
    ("apache-2-limits", r"you may not use this file except in compliance with the licen[cs]e"),
    ("agpl-3-or-later", _FREE.format(_AGPL) + " " + _LATER.format("3")),
    ("lgpl-3-or-later", _FREE.format(_LGPL) + " " + _LATER.format("3")),
    ("lgpl-2.1-or-later", _FREE.format(_LGPL) + " " + _LATER.format("2 1")),
    ("agpl-free", _FREE.format(_AGPL) + "$"),
    ("lgpl-free", _FREE.format(_LGPL) + "$"),
    ("gpl-free", _FREE.format(_GPL) + "$"),
    ("gpl-3-or-later", _LATER.format("3")),
    ("gpl-2-or-later", _LATER.format("2")),
    ("2.1-or-later", _LATER.format("2 1")),
    ("mpl-2-notice", r"subject to the terms of the mozilla public licen[cs]e( version| v)? ?2 0"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-names", r"neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("unlicense-grant", r"this is free and unencumbered software released into the public domain"),
    ("cc0-notice", r"(released|dedicated|placed) (in|into|to) the public domain|(file|work|code|software|program|text) is in the public domain"),
    ("agpl-3-title", r"gnu affero general public licen[cs]e version 3 19 november 2007"),
    ("lgpl-3-title", r"gnu lesser general public licen[cs]e version 3 29 june 2007"),
    ("lgpl-2.1-title", r"gnu lesser general public licen[cs]e version 2 1 february 1999"),
    ("gpl-3-title", r"gnu general public licen[cs]e version 3 29 june 2007"),
    ("gpl-2-title", r"gnu general public licen[cs]e version 2 june 1991"),
    ("rights-reserved", r"all rights reserved"),
]

# Licence names in SPDX lines, in lower case, where they differ from the names here.
SPDX_NAMES = {"gpl-2.0-only": "GPL-2.0", "gpl-2.0+": "GPL-2.0-or-later", "gpl-3.0-only": "GPL-3.0", "gpl-3.0+": "GPL-3.0-or-later",
              "lgpl-2.1-only": "LGPL-2.1", "lgpl-2.1+": "LGPL-2.1-or-later", "lgpl-3.0-only": "LGPL-3.0", "lgpl-3.0+": "LGPL-3.0-or-later",
              "agpl-3.0-only": "AGPL-3.0", "agpl-3.0+": "AGPL-3.0-or-later"}
_SPDX_LINE = r"(?i)spdx-licen[cs]e-identifier:[ \t]*([^\r\n]*)"

# Licence and the identifiers that must come in this order, most specific first.
RULES = [
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-limits"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gpl-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "gpl-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "2.1-or-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("AGPL-3.0", ["agpl-3-notice"]),
    ("LGPL-3.0", ["lgpl-3-notice"]),
    ("LGPL-2.1", ["lgpl-2.1-notice"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("EPL-2.0", ["epl-2-notice"]),
    ("EPL-1.0", ["epl-1-notice"]),
    ("BSD-3-Clause", ["bsd-3-notice"]),
    ("BSD-2-Clause", ["bsd-2-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("Zlib", ["zlib-notice"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("proprietary", ["rights-reserved"]),
]
# An SPDX line names its licences itself.
_SPDX = {name.lower(): name for name, _ in RULES if name != "proprietary"} | SPDX_NAMES
RULES += [(name, [f"spdx-{key}"]) for key, name in _SPDX.items()]

# Every known sentence holds one of these words, with any white space and marks between; others need no look-up.
_GAP = "[^a-zA-Z0-9]+"
HINT = f"(?i)licen[cs]e|under{_GAP}|permission|redistribut|" + "|".join(
    phrase.replace(" ", _GAP) for phrase in ("public domain", "rights reserved", "copyright notice", "endorse or promote", "either version"))

# A sentence ends at a mark before white space, or at an empty line.
_SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"


def _normal(text: Column) -> Column:
    return F.btrim(F.regexp_replace(T.lower_ascii(text), "[^a-z0-9]+", " "))


def _named(names: Column) -> Column:
    """Identifiers of all licences named in a normal form."""
    found = F.array(*[F.when(names.rlike(f"(^| )({pattern})( |$)"), F.lit(name)) for name, pattern in NAMES])
    return F.when(names != "", F.filter(found, lambda i: i.isNotNull())).otherwise(F.array().cast("array<string>"))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licences in SPDX and licence lines, then of the known licence sentences of a text, each in order.

    A short notice has one for each licence that it names. Words before a known sentence, such as a heading
    without a full stop, don't hide it.
    """
    def known(form: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES):
            found = F.when(form.rlike(f"(^| )({pattern})( |$)"), F.lit(name)).otherwise(found)
        ids = F.concat(_named(F.regexp_extract(form, NOTICE, 3)), F.filter(F.array(found), lambda i: i.isNotNull()))
        return F.when(form.rlike(DENIAL), F.array().cast("array<string>")).otherwise(ids)

    named = F.split(T.lower_ascii(F.array_join(F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1)), " ")), r"[^a-z0-9.+-]+")
    spdx = F.transform(F.filter(named, lambda n: n.isin(*_SPDX)), lambda n: F.concat(F.lit("spdx-"), n))
    lines = _named(_normal(F.array_join(F.regexp_extract_all(text, F.lit(_LICENCE_LINE), F.lit(1)), " ; ")))
    hinted = F.filter(F.split(text, _SENTENCE_END), lambda s: s.rlike(HINT))
    sentences = F.flatten(F.transform(hinted, lambda s: T.let(_normal(s), known)))
    return F.when(text.rlike(HINT), F.concat(spdx, lines, sentences)).otherwise(F.array().cast("array<string>"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences that each text grants.

    One row per row of `docs`: doc_id, licences (distinct names in the order of RULES) and
    sentence_ids (licences of SPDX lines, then known licence sentences, in order). Both are empty for texts without any, NULL and
    empty texts included. Repeated rows get equal results; an empty table gives no rows; other
    columns are ignored. Reserved rights count only where no licence is granted. Each row is judged by
    itself, without a shuffle.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("(.*?)".join(f"<{i}>" for i in sequence)).alias("form"),
                               F.lit("".join(f"${n}" for n in range(1, len(sequence)))).alias("between")) for name, sequence in RULES])

    def claim(state: Column, rule: Column) -> Column:
        free = F.regexp_replace(state["free"], rule["form"], rule["between"])
        name = F.when(free != state["free"], F.concat(rule["name"], F.lit(","))).otherwise("")
        return F.struct(free.alias("free"), F.concat(state["names"], name).alias("names"))

    def matched(ids: Column) -> Column:
        start = F.struct(F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")).alias("free"), F.lit("").alias("names"))
        names = F.aggregate(rules, start, claim, lambda state: F.array_distinct(F.filter(F.split(state["names"], ","), lambda n: n != "")))
        names = T.let(names, lambda n: F.when(F.size(n) > 1, F.array_remove(n, "proprietary")).otherwise(n))
        return F.struct(F.when(F.size(ids) > 0, names).otherwise(F.array().cast("array<string>")).alias("licences"), ids.alias("sentence_ids"))

    found = T.let(sentence_ids(F.coalesce("text", F.lit(""))), matched)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
