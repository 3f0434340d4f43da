"""Quality and licence classifiers: held-out accuracy and planted statements."""

import random
import textwrap

from placelens import tables
from placelens.llm import licences, quality


def test_quality_of_documents_not_learned_from(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (tables.load(spark, folder, t) for t in ("documents", "labels"))
    model = quality.fit(docs, labels.where("doc_id % 4 <> 0"))
    rows = quality.score(docs.where("doc_id % 4 = 0"), model).join(labels.where("quality is not null"), "doc_id").collect()
    right = [(r["quality_score"] >= 0.5) == bool(r["quality"]) for r in rows]
    assert len(right) > 500 and sum(right) >= 0.97 * len(right)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, 3), (2, "", 0, "en", "s", 3), (None, "a " * 90_000, -5, "", "", 3)],
                                 "doc_id long, text string, n_chars long, lang string, source string, quality_score int")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r["quality_score"] <= 1 for r in quality.score(docs, model).collect())
    assert quality.score(docs.limit(0), model).collect() == []


def test_planted_licence_statements(spark):
    rng = random.Random(3)
    plain = [" ".join(f"word{rng.randrange(300)}" for _ in range(rng.randint(1, 200))) for _ in range(80)]
    families = ["apache", "bsd", "cc", "gpl", "mit", "mpl"]
    rows = [(i, f"{t}\n{licences.TEMPLATES[families[i % 6]][0]}.\n{t}" if i % 2 else t, 1) for i, t in enumerate(plain)]
    rows += [(900, None, 1), (901, "", 1), (902, "\n\n", 1), (None, "x " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences int")
    got = {r["doc_id"]: [x["family"] for x in r["licences"]]
           for r in licences.mark_licences(docs, licences.fit(docs)).collect()}
    assert got == {i: [families[i % 6]] if i is not None and i < 80 and i % 2 else [] for i, _, _ in rows}


def test_notices_wrapped_over_several_lines(spark):
    # Plain text made up for the test, around the usual opening sentences of four licences.
    rng = random.Random(4)
    plain = [" ".join(f"word{rng.randrange(300)}" for _ in range(rng.randint(5, 90))) for _ in range(80)]
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
               "the following conditions are met:",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
               "option) any later version.",
        "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at"}
    rows, expected = [], {}
    for family, notice in notices.items():
        for width in (50, 72, 80):
            for comment in ("", " * "):
                for gap in ("\n", "\n\n"):
                    expected[len(rows)] = [family]
                    rows.append((len(rows), gap.join([textwrap.fill(rng.choice(plain), 72), textwrap.fill(
                        notice, width, initial_indent=comment, subsequent_indent=comment), rng.choice(plain)])))
    rows += [(1000 + i, textwrap.fill(t, 72)) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [x["family"] for x in r["licences"]]
           for r in licences.mark_licences(docs, licences.fit(docs)).collect()}
    assert {i: f for i, f in got.items() if f} == expected


def test_licences_of_the_documents_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in tables.load(spark, sf001, "documents").collect()}
    names = {"gpl": "GNU General Public", "cc": "under CC BY", "mit": "MIT License", "apache": "Apache License"}
    held = {(i, f) for i, t in texts.items() for f, name in names.items() if name in t}
    assert {(r["doc_id"], r["family"]) for r in licences.document_licences(spark, sf001).collect()} == held
