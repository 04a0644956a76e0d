"""Command-line interface with one command per job, for scheduled or manual runs."""

import logging
from collections.abc import Sequence
from skyledger.runtime import build_session, scratch_scope
