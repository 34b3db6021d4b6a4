"""Test the booking models."""

import numpy as np

from aislewise.plans import lodging
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import read_table
from tests.comparison import to_pandas, pairwise_auc


def test_booking_models_from_tsv_export(spark, data_dir, tmp_path):
    export_path = f"{tmp_path}/export"
    read_table(spark, data_dir, "listing_nights").repartition(3).write.csv(
        export_path, sep="\t", header=True
    )
    predictions = to_pandas(
        lodging.booking_request_models(spark, data_dir, str(tmp_path), export_path)
    )
    assert predictions.market_probability.isna().equals(predictions.market == "Nowhere")
    holdout = predictions[predictions.held_out].dropna()
    assert pairwise_auc(holdout.requested, holdout.pooled_probability) > 0.75
    assert pairwise_auc(holdout.requested, holdout.market_probability) > 0.75

    north_importance = to_pandas(
        lodging.booking_feature_importance(spark, data_dir)
    ).query("market == 'North'")
    north_importance = north_importance.set_index("feature")
    training = predictions.query("market == 'North' and ~held_out")
    occupancy = training.merge(
        to_pandas(lodging.listing_features(spark, data_dir))
    ).occupancy
    assert (
        len(north_importance),
        north_importance.place["occupancy"],
        north_importance.spread["is_peak"],
    ) == (16, 1, 0)
    assert np.isclose(
        north_importance.spread["occupancy"], occupancy.std(ddof=0) / np.ptp(occupancy)
    )
    stored_model = (
        Outputs(spark, str(tmp_path))
        .read_table("booking_coefficients")
        .where("market = 'North'")
        .first()
    )
    slope = stored_model.slopes[stored_model.features.index("occupancy")]
    assert np.isclose(
        slope * np.ptp(occupancy), north_importance.coefficient["occupancy"]
    )
