"""What Python workers on the executors need."""

from cabflow.session import prepare_workers

__all__ = ["prepare_workers"]
