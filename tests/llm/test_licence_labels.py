"""Licence labels of made-up notices."""
import pytest

from shopfloor.llm import licenses

NOTICES = {
    "Copyright 2020. All rights reserved.": ["reserved"], "Some rights reserved": ["some-reserved"],
    "No rights reserved": [], "rights all reserved": [], "mit, a license": [],
    "Creative Commons Attribution 4.0": ["cc-by"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License":
        ["cc-by-nc-sa"],
    "Licensed under CC BY-NC-ND 4.0": ["cc-by-nc-nd"], "licensed under CC-BY-SA 4.0": ["cc-by-sa"],
    "Creative Commons Attribution; Creative Commons Attribution-NoDerivatives": ["cc-by", "cc-by-nd"],
    "GNU Lesser General Public License": ["lgpl"], "Released under the MIT License. MIT License": ["mit", "mit"],
    "Redistribution and use in source and binary forms, with or without": ["bsd"],
    "Redistribution and sale in source and binary forms": [],
}


@pytest.mark.parametrize("copies", [1, 7])
def test_whole_key_phrases_and_the_strictest_licence_count(spark, copies):
    rows = [(text,) for text in NOTICES] * copies
    found = licenses.find_licences(spark.createDataFrame(rows, "text string"), keep=("text",)).collect()
    assert len(found) == len(rows)
    assert {r.text: [n.label for n in r.notices or []] for r in found} == NOTICES
    assert all((r.score > 0) == bool(NOTICES[r.text]) for r in found)
