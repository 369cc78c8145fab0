"""Point lookups on a member store while another job writes to it. Cost scales with the number of keys."""

from datetime import date

from pyspark.sql import DataFrame

from rosterflow.operators import lookups
from rosterflow.operators.cleaning import clean_emails, clean_member_ids
from rosterflow.operators.frames import filter_accepted
from rosterflow.sources.folders import materialize
from rosterflow.sources.output import Output
from rosterflow.streaming.store import WEB_REQUESTS, MemberStore


class StoreReader:
    """Read-only snapshot of any sign-up job's members as of a given batch (default: the last committed batch).

    Events are written last, so their presence means the batch has also saved its members and emails. Later batches,
    whether complete or partially written, are not visible. Open a new reader to see newer data.
    """

    def __init__(self, output: Output, after_batch: int | None = None):
        store = MemberStore(output, WEB_REQUESTS)
        committed_batches = store.events.batches()
        if not store.emails.is_seeded():
            raise FileNotFoundError(f"There is no member store in {output.folder}")
        if after_batch is not None and after_batch not in committed_batches:
            raise ValueError(
                f"The store in {output.folder} has not finished a batch {after_batch}"
            )
        self._store = store
        self._before = 1 + (
            max(committed_batches, default=-1) if after_batch is None else after_batch
        )

    def lookup_by_id(
        self, keys: DataFrame, as_of: date, row_id: str = "seq"
    ) -> DataFrame:
        """Run ``lookups.lookup_by_id`` on the snapshot, reading at most one ``members`` page per distinct valid id."""
        ids = filter_accepted(clean_member_ids(keys)).select("member_id")
        return lookups.lookup_by_id(keys, self._members(ids), as_of, row_id)

    def lookup_by_email(
        self, keys: DataFrame, as_of: date, row_id: str = "check_id"
    ) -> DataFrame:
        """Run ``lookups.lookup_by_email`` on the snapshot, reading one ``emails`` and one ``members`` page per match.

        If the store was seeded from a corrupt table with a duplicate email, either member may be returned.
        """
        emails = materialize(
            filter_accepted(clean_emails(keys)).select("email").distinct()
        )
        ids = self._store.emails.versions(emails, self._before).select("id")
        return lookups.lookup_by_email(keys, self._members(ids), as_of, row_id)

    def _members(self, ids: DataFrame) -> DataFrame:
        return materialize(
            self._store.members.get(materialize(ids.distinct()), self._before)
        )
