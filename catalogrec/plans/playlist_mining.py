"""Batch job that mines frequent track sets and association rules from playlists."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from catalogrec.catalog.tables import CatalogFolder
from catalogrec.operators.rules import generate_association_rules
from catalogrec.playlists import baskets, mining
from catalogrec.playlists.codes import Codes, TrackCodes, track_codes, build_user_codes
from catalogrec.storage.publish import Report, report_table
from catalogrec.storage.restart import StageCheckpoints

SETS_TABLE = "frequent_track_sets"
RULES_TABLE = "track_association_rules"
PREVIEW_ROWS = 20


class PlaylistStages:
    """Playlist-derived tables, computed lazily unless already checkpointed in ``output``."""

    def __init__(
        self,
        catalog: CatalogFolder,
        output: str,
        settings: mining.MiningSettings = mining.DEFAULT_MINING_SETTINGS,
    ) -> None:
        self.catalog = catalog
        self.settings = settings
        self.points = StageCheckpoints(catalog.spark, output)

    @cached_property
    def credited_names(self) -> DataFrame:
        """The names used to match playlist entries to each track."""
        return self.points.table(
            "track_artist_names",
            lambda: baskets.track_artist_names(self.catalog),
            self.catalog.paths(*baskets.NAME_TABLES),
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The playlist entries with their track ids. The join is recomputed, not checkpointed."""
        return baskets.match_playlist_entries(
            self.catalog["playlist"], self.credited_names
        )

    @cached_property
    def members(self) -> DataFrame:
        """The mining input, with one row per basket and track."""
        return self._from_entries("basket_members", baskets.members)

    @cached_property
    def baskets(self) -> DataFrame:
        """The baskets with one row each, for consumers outside Spark."""
        return self._from_entries("playlist_baskets", baskets.baskets)

    @cached_property
    def track_codes(self) -> TrackCodes:
        """The integer surrogate keys for catalogue tracks, used in the encoded tables."""
        ids = self.catalog["tracks"].select("id")
        input_paths = self.catalog.paths("tracks")
        return TrackCodes(
            self.points.table(
                "track_codes", lambda: track_codes(ids).table, input_paths
            )
        )

    @cached_property
    def codes(self) -> Codes:
        """The surrogate keys for all playlist users, together with ``track_codes``."""
        return Codes(
            build_user_codes(self.catalog["playlist"].select("user_id")),
            self.track_codes,
        )

    @cached_property
    def coded_members(self) -> DataFrame:
        """The ``members`` table encoded with ``track_codes``, for shuffle-heavy jobs."""
        return self._from_coded_entries(
            "coded_members", baskets.members, self.catalog["playlist"]
        )

    @cached_property
    def user_tracks(self) -> DataFrame:
        """The distinct tracks of each user."""
        return self._from_entries("user_tracks", baskets.user_tracks)

    @cached_property
    def coded_user_tracks(self) -> DataFrame:
        """The ``user_tracks`` table encoded with ``codes``, used as input for recommendations."""
        playlist = self.codes.users.encoded(self.catalog["playlist"])
        return self._from_coded_entries(
            "coded_user_tracks", baskets.user_tracks, playlist
        )

    @cached_property
    def sets(self) -> DataFrame:
        """The published frequent itemsets."""
        itemsets = self._itemsets
        return self.points.table(
            SETS_TABLE,
            lambda: mining.format_itemsets(itemsets),
            self.points.paths("itemsets"),
        )

    @cached_property
    def rules(self) -> DataFrame:
        """The published rules. Changing ``min_confidence`` reuses the checkpointed itemsets."""
        itemsets = self._itemsets
        min_confidence = self.settings.min_confidence

        def build_rules() -> DataFrame:
            return mining.format_rules(
                generate_association_rules(itemsets, self._basket_count, min_confidence)
            )

        return self.points.table(
            RULES_TABLE, build_rules, self.points.paths("itemsets"), min_confidence
        )

    @cached_property
    def _itemsets(self) -> DataFrame:
        members = self.members
        return self.points.table(
            "itemsets",
            lambda: mining.mine_frequent_track_sets(
                members, self._basket_count, self.settings
            ),
            self.points.paths("basket_members"),
            self.settings.min_support,
        )

    @cached_property
    def _basket_count(self) -> int:
        return mining.basket_count(self.members)

    def _from_entries(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        entries = self.entries
        input_paths = self.catalog.paths("playlist") + self.points.paths(
            "track_artist_names"
        )
        return self.points.table(name, lambda: transform(entries), input_paths)

    def _from_coded_entries(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        playlist: DataFrame,
    ) -> DataFrame:
        entries = baskets.match_playlist_entries(
            playlist, self.track_codes.encoded(self.credited_names)
        )
        stage_paths = self.points.paths("track_artist_names", "track_codes")
        input_paths = self.catalog.paths("playlist") + stage_paths
        return self.points.table(name, lambda: transform(entries), input_paths)


def run_playlist_mining(
    catalog: CatalogFolder,
    output: str,
    settings: mining.MiningSettings = mining.DEFAULT_MINING_SETTINGS,
    with_sets: bool = True,
    with_rules: bool = True,
) -> dict[str, Report]:
    """Write the itemsets, the rules or both, and report each table's size and top rows."""
    stages = PlaylistStages(catalog, output, settings)
    reports = {}
    if with_sets:
        sorted_itemsets = stages.sets.orderBy(desc("freq"), "track_ids")
        reports[SETS_TABLE] = report_table(
            SETS_TABLE, stages.sets, sorted_itemsets.take(PREVIEW_ROWS)
        )
    if with_rules:
        sorted_rules = stages.rules.orderBy(
            desc("confidence"), "antecedent", "consequent"
        )
        reports[RULES_TABLE] = report_table(
            RULES_TABLE, stages.rules, sorted_rules.take(PREVIEW_ROWS)
        )
    return reports
