"""Read and write toxicity lexicons as JSON files on the driver, for review, editing and reuse across corpora."""

import json
from pathlib import Path

from closebell.llm.toxicity import Lexicon


def write_lexicon(lexicon: Lexicon, path: str) -> None:
    """Write ``weights`` (in descending order), ``exceptions`` and ``bias`` as JSON. Fails if the path exists."""
    weights = dict(
        sorted(lexicon.weights.items(), key=lambda entry: (-entry[1], entry[0]))
    )
    fields = {
        "weights": weights,
        "exceptions": list(lexicon.exceptions),
        "bias": lexicon.bias,
    }
    with open(path, "x", encoding="utf-8") as file:
        json.dump(fields, file, ensure_ascii=False, indent=2)


def read_lexicon(path: str) -> Lexicon:
    """Read a lexicon from a JSON file. Hand-written files only need to define ``weights``."""
    return Lexicon(**json.loads(Path(path).read_bytes()))
