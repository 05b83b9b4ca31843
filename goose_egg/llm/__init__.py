"""Prepare text corpora for training language models.

=================  ==========================================================================
archives           write and read WARC records in seekable Zstandard bundles
boilerplate        drop lines that are repeated across many pages of a site
decontamination    find benchmark items in documents using fuzzy matching
extraction         extract the main content of a web page by scoring its DOM tree
languages          identify a text's language using compression-based classification
mixing             upsample or downsample sources to target weights
near_duplicates    cluster near-duplicate documents by word shingle similarity
negatives          mine hard negatives: vectors of another label that score near a positive
pseudonyms         pseudonymize personal numbers, dates and addresses with keyed surrogates
quality            clean documents line by line, and reject those that lose too much content
secrets            detect credentials, using a random forest to filter false positives
spelling           map rare spellings to a frequent word at edit distance 1
toxicity           score each clause for insults and threats
queries            apply the operators to the tables in a directory
=================  ==========================================================================

Operators read only the columns they reference, so extra input columns cause no conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
