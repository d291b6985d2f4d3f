"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and can be used by itself; ``queries`` applies
each of them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

* ``language_id``: language of a text from bit-sliced Bloom filters of character n-grams.
* ``line_dedup``: drops lines that many pages of one site share.
* ``simhash_dedup``: near-duplicate groups from SimHash fingerprints and a covering code.
* ``decontaminate``: finds benchmark passages, edited copies included.
* ``mixing``: mixes sources in target proportions as fixed-length blocks.
* ``html_extract``: main text of web pages, with templates deduced per site.
* ``secret_scan``: credentials and random-looking strings.
* ``quality_rules``: rule statistics and an isolation forest over them.
* ``license_scan``: licence statements, by a set-similarity join with templates.
* ``warc``: seekable Zstandard bundles of WARC records.
"""
