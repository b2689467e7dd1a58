"""Spatial analysis jobs: player movement and net worth growth by map location."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.grid import MapBounds
from replaylake.operators import (
    growth,
    heatmaps,
    movement,
    neighbours,
    samples,
    territory,
)
from replaylake.sources.pictures import PictureSize, write_heatmaps
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_map_bounds, read_map_picture, read_samples


def _read_samples_and_bounds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MapBounds]:
    return read_samples(spark, data_dir), read_map_bounds(spark, data_dir)


def spatial_growth_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_id: int | None = None,
    player_name: str | None = None,
) -> DataFrame:
    """Report each player's top twenty map cells by net worth gained.

    Writes ``sample_spans``, ``coordinate_ranges``, ``delta_stats``, ``top_cells`` and ``concentration``.
    The last three are derived from ``cell_deltas``, so the samples are shuffled only once.
    """
    bounds = read_map_bounds(spark, data_dir)
    samples_df = read_samples(spark, data_dir, match_id, player_name)
    report = Report(spark, "spatial_growth_report", output_dir)
    base_tables = report.write_all(
        cell_deltas=growth.aggregate_cell_deltas(samples_df, bounds),
        sample_spans=samples.sample_spans(samples_df),
        coordinate_ranges=growth.coordinate_ranges(samples_df, bounds),
    )
    growth_cells = growth.growth_cells(base_tables["cell_deltas"], bounds)
    return report.write_all(
        top_cells=growth.rank_growth_cells(growth_cells),
        concentration=growth.compute_growth_concentration(growth_cells),
        delta_stats=samples.sum_delta_counts(
            base_tables["cell_deltas"], base_tables["sample_spans"]
        ),
    )["top_cells"]


def spatial_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every map cell in which a player gained net worth, with its share of their on-map growth."""
    samples_df, bounds = _read_samples_and_bounds(spark, data_dir)
    return growth.growth_cells(growth.aggregate_cell_deltas(samples_df, bounds), bounds)


def spatial_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each player's growth that comes from their top five map cells."""
    return growth.compute_growth_concentration(spatial_growth(spark, data_dir))


def map_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the map bounds against each player's range of world and normalized coordinates."""
    return growth.coordinate_ranges(*_read_samples_and_bounds(spark, data_dir))


def farming_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hero's farming regions as connected components of high-growth cells on a 40x40 grid."""
    return growth.find_farming_regions(*_read_samples_and_bounds(spark, data_dir))


def heatmap_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_id: int | None = None,
    player_name: str | None = None,
) -> DataFrame:
    """Build every player's movement, growth and efficiency heatmaps as dense 10x10 grids.

    Writes ``grids``, ``layers`` (the same grids as three labelled layers), ``summary`` and ``top_efficiency_cells``.
    Raises ``RuntimeError`` if a written grid does not reconcile with its player's samples. Returns one row per cell.
    """
    bounds = read_map_bounds(spark, data_dir)
    samples_df = read_samples(spark, data_dir, match_id, player_name)
    report = Report(spark, "heatmap_report", output_dir)
    base_tables = report.write_all(
        cell_exposure=heatmaps.cell_exposure(samples_df, bounds),
        players=heatmaps.player_names(samples_df),
    )
    outputs = report.write_all(
        grids=heatmaps.player_grids(
            base_tables["cell_exposure"], base_tables["players"]
        ),
        summary=heatmaps.spatial_summary(base_tables["cell_exposure"]),
        top_efficiency_cells=heatmaps.top_efficiency_cells(
            base_tables["cell_exposure"]
        ),
    )
    if mismatch_count := heatmaps.unbalanced_grids(
        outputs["grids"], outputs["summary"]
    ).count():
        raise RuntimeError(
            f"the grids of {mismatch_count} players do not add up to their samples"
        )
    report.write("layers", heatmaps.grid_layers(outputs["grids"]))
    return heatmaps.grid_cells(outputs["grids"])


def heatmap_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_id: int | None = None,
    player_name: str | None = None,
    size: PictureSize = PictureSize(),
    full_colour: bool = False,
) -> DataFrame:
    """Render every player's three heatmaps as titled PNG images overlaid on the data directory's ``map_picture``.

    Overwrites ``pictures``, with one subdirectory per match. Returns the ``index`` of the written files, with each
    image's rendered cell count and maximum cell value. Images are quantized to a 256-colour palette fitted to the
    map and the colour scale; ``full_colour`` keeps exact colours but makes the files several times larger.
    """
    bounds = read_map_bounds(spark, data_dir)
    samples_df = read_samples(spark, data_dir, match_id, player_name)
    grids = heatmaps.player_grids(
        heatmaps.cell_exposure(samples_df, bounds), heatmaps.player_names(samples_df)
    )
    report = Report(spark, "heatmap_images", output_dir)
    background = read_map_picture(spark, data_dir)
    index = write_heatmaps(
        heatmaps.grid_layers(grids),
        report.path("pictures"),
        background,
        size,
        full_colour,
    )
    return report.write("index", index)


def heatmap_previews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render all players' heatmaps as 400x400 thumbnails (a twentieth of the full size) for browsing whole leagues."""
    return heatmap_images(
        spark, data_dir, output_dir, size=PictureSize(inches=4, dpi=100)
    )


def top_efficiency_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's top fifteen map cells by efficiency, among those with at least 60 samples."""
    return heatmaps.top_efficiency_cells(
        heatmaps.cell_exposure(*_read_samples_and_bounds(spark, data_dir))
    )


def spatial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total on-map samples and growth alongside their heatmap grid totals."""
    return heatmaps.spatial_summary(
        heatmaps.cell_exposure(*_read_samples_and_bounds(spark, data_dir))
    )


def hero_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all matches into movement, growth and efficiency heatmaps per hero and side."""
    return heatmaps.hero_heatmaps(*_read_samples_and_bounds(spark, data_dir))


def movement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's distance walked, idle time and teleport count."""
    return movement.movement_profile(read_samples(spark, data_dir))


def player_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of a match each player spends alone, near allies or near enemies."""
    return movement.compute_player_proximity(read_samples(spark, data_dir))


def map_control_timeline(
    spark: SparkSession, data_dir: str, match_id: int | None = None
) -> DataFrame:
    """Compute each side's share of map control per minute, assigning each cell to the nearest player's side."""
    return territory.compute_control_timeline(
        read_samples(spark, data_dir, match_id), read_map_bounds(spark, data_dir)
    )


def hero_movement_equilibrium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's stationary distribution over map cells by running PageRank on its cell transitions."""
    return movement.compute_cell_pagerank(
        movement.count_cell_transitions(*_read_samples_and_bounds(spark, data_dir))
    )


def similar_movement_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player's game, find the five nearest neighbours in other matches by movement similarity."""
    return neighbours.find_similar_games(
        neighbours.build_movement_vectors(*_read_samples_and_bounds(spark, data_dir))
    )
