"""A seeded synthetic test dataset with a high proportion of edge cases."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

from ledgerloom.operators.ledger import LEDGER_ACCOUNTS
from ledgerloom.vocabulary import FUNCTIONS, GEOS, MEASURES
from tests import rows

ENTITIES = (1, 2, 3, 4, -5)
SCENARIOS = ("actual", "base_plan", "slump", "freeze", "Base_Plan ", "it's ${odd}", "")
NOTES = (
    None,
    "",
    "",
    " pad ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "slash\\",
    "価格",
    "📉",
    "ｚ",
    "x" * 5000,
)
QUESTIONS = (
    None,
    "",
    "COST OUTLOOK",
    "executive summary",
    "Why is revenue below budget?",
    "how did we do vs plan",
    "next  quarter",
    "¿qué pasó?",
    "hmm " * 3000 + "projection",
)
CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables. Each table omits some entities that appear in the others."""
    rng = Random(seed)
    quarters = (None, "2024-Q1", "2024-Q2", "2025-Q1", "2025-q2", "", "2031-Q1")
    members = (*GEOS[:2], *FUNCTIONS[:2], "EU", None)
    adjustment_kinds = (
        "demand_miss",
        "fx_shock",
        "hiring_overrun",
        "cloud_upside",
        "FX_Shock",
    )
    event_tables = {
        "monthly_financials": _generate_submissions(rng),
        "ledger_entries": _generate_entries(rng),
        "finance_questions": [
            rows.question(text, quarter, entity_id)
            for text in QUESTIONS
            for quarter in quarters
            for entity_id in (1, 2, 4, 9)
        ],
        "plan_adjustments": [
            rows.adjustment(
                rng.choice((-1, 0, 0, 3, 3, 20, 35, 36)),
                rng.choice(adjustment_kinds),
                rng.choice(members),
                rng.choice((None, 0.0, -0.1, 0.05, 0.25)),
                rng.choice(NOTES),
                rng.choice((1, 2, 9)),
            )
            for _ in range(250)
        ],
        "forecast_requests": [
            rows.request(scenario, measure, horizon, rng.choice((1, 2, 4, 9)))
            for scenario in (None, "base_plan", "Actual")
            for measure in (None, "cloud_customers", "Revenue", "event_notes")
            for horizon in (None, 0, 1, 18, 19)
        ],
    }
    return {
        **{
            name: _duplicate_and_shuffle(rng, records)
            for name, records in event_tables.items()
        },
        **_build_assumptions(),
        "code_lists": rows.code_lists(),
    }


def write(data_dir: Path, seed: int = 7, num_files: int = 3) -> str:
    """Write the tables to ``data_dir``, splitting each across ``num_files`` files."""
    for name, records in tables(seed).items():
        for part in range(num_files):
            rows.add_files(data_dir, **{name: records[part::num_files]})
    return str(data_dir)


def _duplicate_and_shuffle(rng: Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + rng.choices(records, k=len(records) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_submissions(rng: Random) -> list[dict]:
    """Generate submissions from few values, so zeros, ties and exact halves are common. Entity 1 has the fewest gaps."""
    values = (0.0, 0.5, 2.0, 2.0, -3.0, 1250.0, 2.5e6, -4e5, 999.5e6, 1.125e9)
    submissions = []
    for entity_id, coverage, null_rate in zip(
        ENTITIES, (0.97, 0.7, 0.4, 0.08, 0.6), (0.02, 0.15, 0.5, 0.1, 1.0)
    ):
        for scenario in SCENARIOS:
            for offset in range(-36 if scenario == "actual" else -3, 24):
                while rng.random() < coverage:
                    measures = {
                        name: None if rng.random() < null_rate else rng.choice(values)
                        for name in MEASURES
                    }
                    loaded_at = CUTOFF + timedelta(
                        microseconds=rng.choice((-1, 0, 10**12))
                    )
                    metadata = {
                        "loaded_at": loaded_at,
                        "event_notes": rng.choice(NOTES),
                    }
                    submissions.append(
                        rows.submission(
                            offset, scenario, entity_id, **measures, **metadata
                        )
                    )
                    if rng.random() < 0.7:
                        break
    return submissions


def _generate_entries(rng: Random) -> list[dict]:
    accounts = (
        *LEDGER_ACCOUNTS,
        "cash_comp",
        "capex",
        " Cloud_Revenue  ",
        "SBC",
        "\tsbc",
        "ads revenue",
        "",
        None,
    )
    entries = [
        rows.entry(
            rng.choice((-14, -13, 0, 1, 2, 5, 6, 20)),
            rng.choice(accounts),
            rng.choice(
                (
                    None,
                    0,
                    *(Decimal(rng.randint(-(10**6), 10**7)) / 100 for _ in range(8)),
                )
            ),
            rng.choice((1, 1, 2, 3, 4)),
            geo=rng.choice((None, "na", "NA", "engineering")),
            function_code=rng.choice((None, *FUNCTIONS, "Research")),
            customer_id=rng.choice((None, *range(30))),
            **rng.choice(({"posting_date": None}, *[{}] * 15)),
        )
        for _ in range(1500)
    ]
    return [
        *entries,
        rows.entry(0, "suspense", 5, entity_id=8),
        rows.entry(3, "capex", 90, entity_id=6),
    ]


def _build_assumptions() -> dict[str, list[dict]]:
    drivers = {
        **{
            "start_customers": 900.0,
            "start_cloud_arpu": 4e4,
            "base_adds": 30.0,
            "base_churn": 0.02,
        },
        **{
            "net_expansion": 0.01,
            "start_marketing": 4e5,
            "marketing_growth": 0.01,
            "response_alpha": 0.4,
        },
        **{
            "reference_spend": 3e5,
            "start_units": 1e3,
            "unit_growth": 0.03,
            "unit_price": 400.0,
        },
        **{
            "start_unit_cost": 450.0,
            "unit_cost_decline": 0.01,
            "start_infra_cost": 0.08,
            "infra_cost_decline": 0.004,
        },
        **{
            "compute_per_user": 0.6,
            "compute_per_dollar": 4e-6,
            "content_pct": 0.07,
            "capex_pct": 0.2,
        },
        **{"opening_cash": 1e6, "other_assets": 5e6},
    }
    zero_policies = dict.fromkeys(
        ("dep_cogs_share", "dso_days", "dpo_days", "tax_rate", "interest_rate"), 0.0
    )
    factors = {"Research": 3, "engineering": 0, "research": None, "sales_marketing": 2}
    growth_mults = [
        {"function_code": code, "factor": factor} for code, factor in factors.items()
    ]
    return {
        "entity_assumptions": [
            rows.entity(
                1,
                **drivers,
                entity_name="Ünit {One} 商事",
                start_year=2025,
                seasonality=[0.9, None, 1.2],
            ),
            rows.entity(
                2, **drivers, **zero_policies, useful_life_months=1, seasonality=[]
            ),
            rows.entity(3, useful_life_months=5, seasonality=[0.0] * 12),
            rows.entity(6, **drivers),
        ],
        "geo_assumptions": [
            rows.geo("na", 2, 20, 0.05, 0.08),
            rows.geo("eu", 0, 10, -0.2, 0, 1.1),
            rows.geo("eu", 1, 9, 0.1, 0.1, 0.9, entity_id=2),
            rows.geo("row", 1, 1, entity_id=9),
        ],
        "function_assumptions": [
            rows.function("engineering", 100, 0.1, 2e5, 0.4, rnd_expense=0.8, cogs=0.2),
            rows.function("sales_marketing", 40, -0.1, 1e5, 0, snm_expense=1),
            rows.function(
                "research",
                300,
                0.3,
                2e5,
                0.5,
                entity_id=2,
                rnd_expense=0.5,
                gna_expense=0.5,
            ),
            rows.function("operations", 5, 0, 1e5, 0.1, entity_id=4, cogs=1),
        ],
        "scenario_library": [
            rows.scenario_row(
                "slump",
                5,
                macro_index=0.5,
                arpu_shock=-0.05,
                churn_add=0.98,
                capex_mult=0.0,
            ),
            rows.scenario_row(
                "freeze",
                5,
                headcount_freeze=True,
                macro_index=0.99,
                headcount_growth_mult=growth_mults,
            ),
            rows.scenario_row(
                "it's ${odd}",
                -1,
                new_geo=True,
                product_launch=True,
                headcount_growth_mult=growth_mults,
            ),
            rows.scenario_row(
                "fast", 9, new_geo=True, new_geo_ramp_months=1, marketing_spend_mult=0.0
            ),
            rows.scenario_row("blank", 0, headcount_growth_mult=[]),
        ],
    }
