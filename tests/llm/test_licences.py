"""Notices in stored documents against the sentences planted there, wording that was not trained on, and odd texts."""

from __future__ import annotations

import os
import re

from chartdex.llm.licences import licence_notices, train_notices

FAMILIES = {"Apache": "apache", "MIT": "mit", "GNU": "gpl", "BY-NC": "cc-by-nc"}


def test_notices_and_odd_texts(spark, data_dir, documents):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    model = train_notices(docs)
    found = {(r["doc_id"], r["family"]) for r in licence_notices(docs, model).where("confirmed").collect()}
    want = {(r["doc_id"], FAMILIES[m]) for r in docs.where("text rlike 'icensed under|under the MIT'").collect()
            for m in re.findall(r"under (?:the )?(?:CC )?(Apache|MIT|GNU|BY-NC)", r["text"])}
    assert len(want) > 200 and found == want
    odd = documents([None, "", "\n\n", "His licence to drive was renewed by the general in public.",
                     "Intro\nCopyright 2024 Ann. Licensed under the Apache License, Version 2.0\nEnd",
                     "This file is released under the terms of the MIT License", "word " * 100000])
    out = {(r["doc_id"], r["paragraph"], r["family"]) for r in licence_notices(odd.union(odd), model).where("confirmed").collect()}
    assert out == {(4, 1, "apache"), (5, 0, "mit")}
    wrapped = documents([
        """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
        """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
        """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at eclipse.org""",
        """// Permission to use, copy, modify, and/or distribute this software for any
// purpose with or without fee is hereby granted, provided that the above
// copyright notice and this permission notice appear in all copies."""])
    out = {(r["doc_id"], r["paragraph"], r["family"]) for r in licence_notices(wrapped, model).where("confirmed").collect()}
    assert out == {(0, 0, "gpl"), (1, 0, "mit"), (2, 0, "lgpl"), (3, 0, "epl"), (4, 0, "isc")}
    assert licence_notices(documents([]), train_notices(documents([]))).count() == 0
