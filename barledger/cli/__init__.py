"""Command-line interface, with one subcommand for each manual or scheduled job."""

import logging
import sys
from collections.abc import Sequence

from barledger.cli.arguments import build_parser
from barledger.plans.load import LoadRejectedError, EmptyRunError
from barledger.schemas import INPUT_TABLES, STORE_TABLES
from barledger.session import build_session
from barledger.sources.filesystem import Folder
from barledger.sources.store import Store
