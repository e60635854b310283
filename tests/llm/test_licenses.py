"""License notices found in running text."""

from clasp.llm.licenses import scan_licenses


def test_notices_are_found_wherever_they_stand(spark):
    # Made up for the test.
    texts = [
        "Some words first. Released under the MIT License. And more.", "All rights reserved.", None, "", "word",
        "This work is licensed under the GNU General Public License, version 3.",
        "LICENSED under the apache license version 2.0\nand all rights reserved", "The license was under review, the MIT said.",
        "filler " * 30_000 + "Licensed under CC BY-NC 4.0.", "Licensed now under the Apache License, Version 2.0",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [m.license for m in r.notices] for r in scan_licenses(rows).collect()}
    assert got == {0: ["MIT"], 1: ["all rights reserved"], 2: [], 3: [], 4: [], 5: ["GPL-3.0"],
                   6: ["Apache-2.0", "all rights reserved"], 7: [], 8: ["CC-BY-NC-4.0"], 9: ["Apache-2.0"]}
    assert scan_licenses(rows.limit(0)).count() == 0


def test_license_texts_headers_and_common_wordings_are_found(spark):
    grant = ("Permission is hereby granted, free of charge, to any {} obtaining a copy of this software and associated "
             'documentation files (the "Software"), to deal in the Software without restriction, including the rights to use')
    header = ("# This {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1}General "
              "Public License as published by\n# the Free Software Foundation, either version {2} of the License, or\n"
              "# (at your option) any later version.")
    # Made up for the test.
    wanted = {
        grant.format("person"): ["MIT"], grant.format("individual"): ["MIT"],
        "Licensed under the MIT License": ["MIT"], "It is distributed under an MIT license.": ["MIT"],
        header.format("program", "", 3): ["GPL-3.0"], header.format("library", "Lesser ", 2.1): ["LGPL-2.1"],
        header.format("tool", "", 2).replace("modify", "change"): ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License": [],
        "Any person may obtain a copy of this free software of the Public License office": [],
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id int, text string")
    got = {r.doc_id: [m.license for m in r.notices] for r in scan_licenses(rows).collect()}
    assert got == dict(enumerate(wanted.values()))
