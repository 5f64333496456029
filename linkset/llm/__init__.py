"""Operators that turn a raw corpus into training data for language models.

They take and return DataFrames. :mod:`linkset.llm.queries` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

from linkset.llm.archive import archive_pages, archive_records, read_archive
from linkset.llm.extraction import LineBlocks, extract_main_text
from linkset.llm.fingerprints import Fingerprinter, with_fingerprints
from linkset.llm.importance import HashedNgrams, importance_resample
from linkset.llm.language import LanguageModel, train_language_model
from linkset.llm.mixing import SourceMix, cyclic_weights, mix_sources
from linkset.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from linkset.llm.neighbours import PartitionIndex, nearest_neighbours
from linkset.llm.packing import assemble_sequences, pack_documents
from linkset.llm.passages import remove_repeated_passages, repeated_passages
from linkset.llm.periodic import RunRule, with_periodic_runs
from linkset.llm.quality import QualityModel, train_quality_model
from linkset.llm.secrets import redact_secrets, scan_secrets
from linkset.llm.warc import read_warc, warc_field, write_warc
from linkset.llm.windows import PassageRule

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Fingerprinter",
    "HashedNgrams",
    "LanguageModel",
    "LineBlocks",
    "PartitionIndex",
    "PassageRule",
    "QualityModel",
    "RunRule",
    "SourceMix",
    "archive_pages",
    "archive_records",
    "assemble_sequences",
    "cyclic_weights",
    "drop_near_duplicates",
    "extract_main_text",
    "importance_resample",
    "mix_sources",
    "near_duplicate_groups",
    "nearest_neighbours",
    "pack_documents",
    "read_archive",
    "read_warc",
    "redact_secrets",
    "remove_repeated_passages",
    "repeated_passages",
    "scan_secrets",
    "train_language_model",
    "train_quality_model",
    "warc_field",
    "with_fingerprints",
    "with_periodic_runs",
    "write_warc",
]
