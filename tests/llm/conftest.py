"""Python workers import the operators, so they need the repository's folder."""

import os
import sys
from pathlib import Path

ROOT = str(Path(__file__).parents[2])
if ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
