"""Jobs that train a tree on a typed table and save the model under `<output>/model`."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabletree.functions.columns import column
from tabletree.functions.draws import DEFAULT_SEED
from tabletree.operators.cleaning import filter_labelled_rows, usable_rows
from tabletree.operators.dictionaries import fit_dictionary
from tabletree.operators.roles import ColumnRoles
from tabletree.operators.splits import split_in_order, split_randomly, get_train_test
from tabletree.plans.preparation import quarantine_invalid_rows
from tabletree.sources.storage import scratch_scope
from tabletree.sources.tables import save_table
from tabletree.trees.binned import fit_binned_tree
from tabletree.trees.exact import fit_exact_tree
from tabletree.trees.model import TreeModel
from tabletree.trees.settings import ParamGrid, TreeParams
from tabletree.trees.tuning import grid_search, tune_tree
from tabletree.trees.unpruned import fill_features, fit_unpruned_tree


def train_tree(
    rows: DataFrame, output: str, roles: ColumnRoles, setting: TreeParams = TreeParams()
) -> TreeModel:
    """Fit a binned tree on all valid rows, and save it with the dictionaries of its categorical features."""
    valid_df = quarantine_invalid_rows(rows, roles, output)
    with scratch_scope(rows.sparkSession):
        model = fit_binned_tree(valid_df, roles, setting)
        if roles.categorical:
            model = replace(model, dictionary=fit_dictionary(valid_df, roles.coded))
        return model.save(f"{output}/model")


def train_exact_tree(
    rows: DataFrame,
    output: str,
    roles: ColumnRoles,
    setting: TreeParams = TreeParams(max_depth=5),
) -> TreeModel:
    """Fit a tree with exact split thresholds. Each level is checkpointed, so a restart resumes after the last one."""
    with scratch_scope(rows.sparkSession):
        return fit_exact_tree(usable_rows(rows, roles), roles, setting, output).save(
            f"{output}/model"
        )


def train_unpruned_tree(
    rows: DataFrame, output: str, roles: ColumnRoles, order_by: str
) -> DataFrame:
    """Fit an unpruned tree on the first 80% of the labelled rows, and score both splits, tagged by `subset`.

    Missing values are imputed with the training set medians, which are saved with the model.
    """
    split_df = split_in_order(filter_labelled_rows(rows, roles.checked(rows)), order_by)
    train_df, roles, medians = fill_features(get_train_test(split_df)[0], roles)
    with scratch_scope(rows.sparkSession):
        model = replace(fit_unpruned_tree(train_df, roles), medians=medians).save(
            f"{output}/model"
        )
    return model.score(split_df)


def search_settings(
    rows: DataFrame,
    output: str,
    roles: ColumnRoles,
    grid: ParamGrid = ParamGrid(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a cross-validated grid search on a random training split, and write the scores to `<output>/scores`."""
    train_df, _ = get_train_test(
        split_randomly(usable_rows(rows, roles), roles.split_key, seed=seed)
    )
    return save_table(grid_search(train_df, roles, grid, seed), f"{output}/scores")


def tune_and_predict(
    rows: DataFrame,
    output: str,
    roles: ColumnRoles,
    grid: ParamGrid = ParamGrid(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune and refit a tree on 70% of the valid rows, and write test set predictions to `<output>/predictions`.

    `probability` is the proportion of the predicted class in its leaf. Grid search scores are written to
    `<output>/scores`.
    """
    train_df, test_df = get_train_test(
        split_randomly(usable_rows(rows, roles), roles.split_key, seed=seed)
    )
    tuning_result = tune_tree(train_df, roles, grid, seed)
    save_table(tuning_result.scores, f"{output}/scores")
    predictions_df = (
        tuning_result.model.save(f"{output}/model")
        .score(test_df)
        .select(
            *map(column, (*roles.key, roles.target)),
            "predicted",
            col("confidence").alias("probability"),
            lit(tuning_result.setting.max_depth).alias("max_depth"),
            lit(tuning_result.setting.min_rows).alias("min_rows"),
        )
    )
    return save_table(predictions_df, f"{output}/predictions")


def train_and_predict_rest(
    rows: DataFrame,
    output: str,
    roles: ColumnRoles,
    order_by: str,
    setting: TreeParams = TreeParams(),
) -> DataFrame:
    """Fit a tree on the first 80% of any table's valid rows; return predictions for the rest, cast to the target type."""
    train_df, test_df = get_train_test(
        split_in_order(usable_rows(rows, roles.checked(rows)), order_by)
    )
    model = fit_binned_tree(train_df, roles, setting).save(f"{output}/model")
    prediction_col = col("predicted").cast(rows.schema[roles.target].dataType)
    return model.score(test_df).select(
        *map(column, (*roles.key, roles.target)), prediction_col
    )
