"""Licences of files: texts, headers and notices matched by TF-IDF cosine, then inherited along the path.

Everything is DataFrame operations. Whole files are compared with whole licence
texts, headers with standard headers, and single sentences with one-line notices.
Each distinct piece is compared once, however many files carry it, and each
directory looks for its licence once.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One-line notices by which licences are named.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License", "The MIT License (MIT)", "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991", "SPDX-License-Identifier: GPL-2.0"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007", "SPDX-License-Identifier: GPL-3.0"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0"),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
}
#: The GNU licences' standard file header, and the name and version that each licence puts in it.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.
You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Standard file headers of other licences.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: Licences whose whole text serves as the header of a file.
SHORT = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
#: What is compared, from the whole file down, and the least cosine that counts as a match.
TEXT, BLOCK, NOTICE = 0, 1, 2
LEAST_COSINE = {TEXT: 0.9, BLOCK: 0.75, NOTICE: 0.6}

#: Sentences without any of these words are no notices.
MARKS = r"(?i)licen[cs]e|permission is hereby|redistribution and use|public domain"
#: Neighbouring paragraphs with any of these words form one header.
HEADER_MARKS = MARKS + r"|copyright|redistribution|warrant|free software"
SENTENCE_END = r"\n|(?<=[.!?;]) +"
PARAGRAPH_END = r"\n[ \t]*\n\s*"
COMMENT = r"[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)"
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([-.][^/]*)?$"


def templates() -> list[tuple[int, str, str]]:
    """Texts to compare with: level, licence, text."""
    texts = {file.name.removesuffix(".txt"): file.read_text() for file in resources.files(__package__).joinpath("licence_texts").iterdir() if file.name.endswith(".txt")}
    # The Affero licence is the GPL with this name in nearly all places.
    texts["AGPL-3.0"] = re.sub(r"(?i)\bgeneral\s+public\s+license", "Affero General Public License", texts["GPL-3.0"])
    headers = HEADERS | {licence: GNU_HEADER.format(*name) for licence, name in GNU_NAMES.items()} | {licence: texts[licence] for licence in SHORT}
    return ([(TEXT, *t) for t in sorted(texts.items())] + [(BLOCK, *t) for t in sorted(headers.items())]
            + [(NOTICE, licence, t) for licence, notices in NOTICES.items() for t in notices])


def _terms(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), 1)


def matched(pieces: DataFrame) -> DataFrame:
    """Distinct pieces (level, id, piece) that match a template of their level: level, id, licence, cosine.

    Terms are weighed by how few templates have them. Ties go to the licence
    that is first in the alphabet.
    """
    rows = [(level, licence, i, t) for i, (level, licence, t) in enumerate(templates())]
    counted = pieces.sparkSession.createDataFrame(rows, "level int, licence string, template int, text string")
    counted = counted.select("level", "licence", "template", F.explode(_terms("text")).alias("term")).groupBy("level", "licence", "template", "term").count()
    rare = counted.groupBy("term").agg((F.log(F.lit(1.0 + len(rows)) / (1 + F.count("*"))) + 1).alias("idf"))
    weighed = counted.join(rare, "term").withColumn("w", F.col("count") * F.col("idf"))
    length = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    known = weighed.join(length, "template").select("level", "licence", "template", "term", (F.col("w") / F.col("size")).alias("w"))

    unknown = F.log(F.lit(1.0 + len(rows))) + 1
    own = pieces.dropDuplicates(["level", "id"]).select("level", "id", F.explode(_terms("piece")).alias("term")).groupBy("level", "id", "term").count()
    own = own.join(F.broadcast(rare), "term", "left").select("level", "id", "term", (F.col("count") * F.coalesce("idf", unknown)).alias("v"))
    size = own.groupBy("level", "id").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("size"))
    dots = own.join(F.broadcast(known), ["level", "term"]).groupBy("level", "id", "licence", "template").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
    cosine = dots.join(size, ["level", "id"]).select("level", "id", "licence", F.round(F.col("dot") / F.col("size"), 9).alias("cosine"))
    best = cosine.groupBy("level", "id").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("b"))
    least = F.element_at(F.create_map(*(F.lit(x) for pair in LEAST_COSINE.items() for x in pair)), F.col("level"))
    return best.where(-F.col("b.c") >= least).select("level", "id", F.col("b.licence").alias("licence"), (-F.col("b.c")).alias("cosine"))


def pieces_of(files: DataFrame) -> DataFrame:
    """What to compare of each file that mentions a licence: path, block, level, piece, id.

    That is the whole text (block -1), each header, and each sentence of a header with
    a notice. Comment signs are taken off; a header ends where the comment does.
    """
    ended = F.regexp_replace("text", rf"(?m)^({COMMENT}.*\n)(?!{COMMENT})", "$1\n")
    bare = files.where("path is not null").where(F.col("text").rlike(MARKS)).select("path", F.regexp_replace(ended, rf"(?m)^{COMMENT}", "").alias("piece"))
    paragraphs = bare.select("path", F.posexplode(F.split("piece", PARAGRAPH_END)).alias("n", "paragraph")).where(F.col("paragraph").rlike(HEADER_MARKS))
    runs = paragraphs.withColumn("block", F.col("n") - F.row_number().over(Window.partitionBy("path").orderBy("n")) + 1)
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("n", "paragraph")))["paragraph"], "\n")
    blocks = runs.groupBy("path", "block").agg(joined.alias("piece")).where(F.col("piece").rlike(MARKS))
    notices = blocks.select("path", "block", F.explode(F.split("piece", SENTENCE_END)).alias("piece")).where(F.col("piece").rlike(MARKS))
    levels = [(TEXT, bare.withColumn("block", F.lit(-1))), (BLOCK, blocks), (NOTICE, notices)]
    pieces = reduce(DataFrame.union, (found.select("path", "block", F.lit(level).alias("level"), "piece") for level, found in levels))
    return pieces.withColumn("id", F.sha2("piece", 256))


def _directory(path: str) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """One row per file: path, licences (named in the file, sorted), licence, origin, directory.

    origin is "file" if the file has a notice of its own; licence is then the
    closest match. Without one, the licence is that of the nearest directory
    above that has a licence file, the origin "directory". A file without
    either, and one without a path or text, has NULL there. Paths must be
    unique; whole texts are searched. Where a whole text or header matches, the
    sentences in it name nothing more.
    """
    pieces = pieces_of(files.select(F.col(path).alias("path"), F.col(text).alias("text")))
    named = pieces.select("path", "block", "level", "id").join(matched(pieces), ["level", "id"])
    named = named.withColumn("first", F.min("block").over(Window.partitionBy("path"))).where("first >= 0 or block < 0")
    named = named.withColumn("top", F.min("level").over(Window.partitionBy("path", "block"))).where("level = top")
    own = named.groupBy("path").agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("b"))
    own = own.select("path", "licences", F.col("b.licence").alias("own"), F.col("b.c").alias("c"))

    licensed = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory("path").alias("above")).agg(F.min(F.struct("c", "path", "own"))["own"].alias("given"))
    places = files.select(_directory(path).alias("directory")).where("directory is not null").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = places.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
    nearest = inherited.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("n"), "above", "given")).alias("b")).select("directory", F.col("b.above").alias("from"), F.col("b.given").alias("given"))

    found = files.select(F.col(path).alias("path"), _directory(path).alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    origin = F.when(F.col("own").isNotNull(), "file").when(F.col("given").isNotNull(), "directory")
    return found.select("path", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), F.coalesce("own", "given").alias("licence"), origin.alias("origin"), F.when(F.col("own").isNull(), F.col("from")).alias("directory"))
