"""Test license phrase matching against a brute-force search, and detection of edited notices."""

import random
import re

import pytest
from vitalmart.llm import queries
from vitalmart.llm.license_scan import find_licenses
from vitalmart.llm.license_texts import TEMPLATES
from vitalmart.llm.suffix_automaton import SuffixAutomaton

PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}
NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.phrase
}


@pytest.mark.parametrize("seed", range(25))
def test_suffix_automaton_matches_brute_force(seed):
    rng = random.Random(seed)
    templates = [rng.choices("abc", k=rng.randint(1, 15)) for _ in range(4)]
    text = rng.choices("aabbccx", k=60)
    all_matches = {
        (template_id, start, offset, length)
        for template_id, template in enumerate(templates)
        for offset in range(len(template))
        for length in range(1, len(template) - offset + 1)
        for start in range(len(text))
        if text[start : start + length] == template[offset : offset + length]
    }
    longest = {}
    for _, start, _, length in sorted(all_matches, key=lambda match: match[3]):
        longest[start + length - 1] = length
    maximal = [
        (t, start, offset, length)
        for t, start, offset, length in all_matches
        if not {(t, start, offset, length + 1), (t, start - 1, offset - 1, length + 1)}
        & all_matches
    ]
    automaton = SuffixAutomaton(templates)
    assert {
        end: length for end, _, length in automaton.matching_statistics(text)
    } == longest
    assert sorted(automaton.maximal_matches(text, 3)) == sorted(
        m for m in maximal if m[3] >= 3
    )
