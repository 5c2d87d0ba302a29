"""Streaming job factories by name. Each takes the static tables and a dedicated job folder."""

from collections.abc import Callable

from lodgelens.sources.tables import ParquetTables
from lodgelens.streaming.calendar import MonthlyHostIncome
from lodgelens.streaming.job import StreamingJob
from lodgelens.streaming.requests import AlternativesService, RequestDemand
from lodgelens.streaming.reviews import (
    GuestLeaderboard,
    MonthlyBookings,
    ReviewFileLoader,
)
from lodgelens.streaming.updates import CityMarket, NeighbourhoodAssignment

STREAMING_JOBS: dict[str, Callable[[ParquetTables, str], StreamingJob]] = {
    "review_files": lambda t, folder: ReviewFileLoader(t.spark, folder),
    "guest_leaderboard": lambda t, folder: GuestLeaderboard(
        t.spark, folder, t.listings
    ),
    "monthly_bookings": lambda t, folder: MonthlyBookings(t.spark, folder, t.listings),
    "host_income": lambda t, folder: MonthlyHostIncome(t.spark, folder, t.listings),
    "city_market": lambda t, folder: CityMarket(t.spark, folder, t.listings),
    "neighbourhood_assignment": lambda t, folder: NeighbourhoodAssignment(
        t.spark, folder, t.listings, t.polygons
    ),
    "alternatives": lambda t, folder: AlternativesService(
        t.spark, folder, t.listings, t.calendar
    ),
    "request_demand": lambda t, folder: RequestDemand(t.spark, folder, t.listings),
}
