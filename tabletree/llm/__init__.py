"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `main_text` | Extracts the main content of each web page |
| `quality` | Records which quality rules each document fails and applies policies to the results |
| `toxicity` | Scores insults and threats per clause |
| `language_model` | Scores documents using n-gram counts stored in a Bloom filter |
| `near_duplicates` | Groups documents by the Jaccard similarity of their shingles |
| `repeats` | Deduplicates passages across the corpus, keeping the first occurrence |
| `secret_scan` | Detects and redacts passwords, keys and other random-looking tokens |
| `pieces` | Encodes and decodes text using a SentencePiece model, with BPE dropout |
| `packing` | Packs tokenized documents into training sequences |
| `neighbours` | Runs nearest-neighbour search over embeddings |

Documents are rows with an integer `doc_id` and a `text` column. Operators that filter or rewrite documents pass
extra columns through; all other operators ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
