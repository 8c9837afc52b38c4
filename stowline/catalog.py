"""Registry of the queries and jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stowline.jobs import (
    change_capture,
    container_stock,
    history,
    load,
    publish,
    task_state,
)
from stowline.models import demand as demand_models
from stowline.models import shipments as shipment_models
from stowline.plans.audit import exclusions, links, reconciliation
from stowline.plans.lookups import dates, inventory, moves, shipments
from stowline.plans.report import impact
from stowline.plans.sales import baskets, sketches, velocity
from stowline.plans.shipments import backlog, coverage, pending, worklist
from stowline.plans.stock import docks, position, storage, tasks, warehouses
from stowline.plans.supply import (
    demand,
    picking,
    rebalance,
    release,
    routing,
    shortages,
    triage,
)
from stowline.streaming import hourly, lines, sessions, stock
from stowline.streaming import tasks as task_streams

Query = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Report": (
        publish.pending_inventory_report,
        publish.pending_inventory_report_corrected,
        publish.report_with_headings,
        publish.report_csv_export,
        impact.report_correction_impact,
    ),
    "Shipments": (
        pending.shipment_lines,
        pending.pending_shipments,
        pending.requeued_shipments,
        worklist.shipment_worklist,
        worklist.shipment_worklist_corrected,
        coverage.catalog_coverage,
        coverage.stock_coverage,
        coverage.coverage_corrected,
        coverage.line_class,
        coverage.reno_assortment_gaps,
        backlog.order_status_summary,
        backlog.backlog_aging_rollup,
        backlog.overdue_shipments,
        backlog.daily_backlog,
    ),
    "Stock": (
        warehouses.warehouse_stock,
        warehouses.slotted_locations,
        warehouses.bin_capacity_use,
        docks.dock_units,
        docks.dock_stock_corrected,
        docks.dock_inventory,
        docks.dock_pallets,
        docks.dock_dwell_times,
        docks.stranded_dock_stock,
        position.sku_description,
        position.inventory_position,
        position.inventory_position_corrected,
        position.facility_supply,
        tasks.open_tasks,
        tasks.latest_task_transaction,
        tasks.overlapping_tasks,
        tasks.task_cycle_times,
        storage.storage_ancestry,
        storage.storage_root_paths,
        storage.storage_subtree_stock,
    ),
    "Supply": (
        publish.shipment_triage,
        publish.backorder_sourcing,
        demand.pending_demand,
        triage.replacement_shipments,
        shortages.waiting_for_units,
        shortages.available_to_promise,
        shortages.oversold_skus,
        shortages.top_blocking_skus,
        shortages.dock_unload_priority,
        shortages.stock_contention_groups,
        routing.split_plan,
        routing.fewest_facilities,
        picking.bin_pick_allocation,
        picking.last_move_before_authorization,
        release.ship_complete_allocation,
        release.max_release_plan,
        rebalance.stock_rebalance_plan,
        rebalance.rebalanced_shipments,
    ),
    "Sales": (
        velocity.sku_days_on_hand,
        baskets.sku_pair_affinity,
        baskets.frequent_sku_bundles,
        sketches.approx_weekly_assortment,
        sketches.approx_ship_time_quantiles,
        sketches.approx_heavy_skus,
    ),
    "Predictions": (
        shipment_models.flag_risk_model,
        shipment_models.ship_time_model,
        demand_models.sku_demand_forecast,
        demand_models.sku_demand_segments,
    ),
    "Data quality": (
        load.source_snapshot_load,
        links.source_reference_audit,
        exclusions.worklist_exclusions,
        reconciliation.master_inventory_reconciliation,
        reconciliation.line_view_reconciliation,
    ),
    "Stored tables": (
        task_state.task_state_upsert,
        container_stock.open_moves_merge,
        history.worklist_daily_backfill,
        change_capture.capture_changes,
    ),
    "Streams": (
        lines.stream_pending_lines,
        lines.stream_oversold_alerts,
        stock.stream_warehouse_stock,
        hourly.stream_hourly_moves,
        sessions.stream_operator_sessions,
        task_streams.stream_task_first_step,
        task_streams.stream_stalled_tasks,
    ),
    "Lookups": (
        shipments.unblocked_shipments,
        shipments.unexported_shipments,
        shipments.shipment_stages,
        shipments.split_orders,
        shipments.flagged_orders,
        shipments.requeued_routing,
        shipments.attention_requests,
        shipments.routing_slips,
        shipments.priority_spellings,
        shipments.shipment_work_types,
        shipments.unsent_ship_methods,
        shipments.line_unit_shares,
        shipments.shipment_sizes,
        shipments.shipment_assortments,
        shipments.shipments_per_sku,
        dates.recent_orders,
        dates.expiring_orders,
        dates.shipments_past_coverage,
        dates.future_authorizations,
        dates.shipment_ages,
        dates.export_delays,
        dates.warehouse_days,
        dates.open_task_ages,
        dates.authorization_times,
        dates.shipment_dates,
        dates.delivery_quotes,
        dates.quotes_in_report_order,
        inventory.inventory_rows,
        inventory.find_storage_units,
        inventory.bins_in_use,
        inventory.bins_of_warehouse,
        inventory.countable_dock_rows,
        inventory.transit_dock_rows,
        inventory.distinct_bookings,
        inventory.units_by_location_type,
        inventory.bookings_per_sku,
        inventory.bins_per_warehouse,
        inventory.stock_spread,
        inventory.booked_dock_units,
        inventory.catalogue_dock_units,
        inventory.reno_listing_check,
        inventory.unshelved_units,
        inventory.placed_storage_units,
        inventory.slotted_storage_units,
        inventory.stacked_pallets,
        inventory.blank_color_skus,
        inventory.sellable_inventory,
        inventory.sku_barcodes,
        inventory.bin_labels,
        moves.started_tasks,
        moves.directed_tasks,
        moves.tasks_without_destination,
        moves.newest_task_per_container,
        moves.stock_under_open_tasks,
        moves.open_task_steps,
        moves.newest_steps,
        moves.verified_steps,
        moves.last_scan_per_account,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}
