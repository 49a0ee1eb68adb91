from commentflow.plans.layers import create_layers


def test_layers_are_created_once(spark, tmp_folder):
    root = f"{tmp_folder}/warehouse_layers"
    first = {tuple(r) for r in create_layers(spark, root, ("text_comment_1",)).collect()}
    again = {tuple(r) for r in create_layers(spark, root, ("text_comment_1",)).collect()}
    assert first == again
    assert {("m2", "streaming"), ("staging", "streaming"), ("staging", "text_comment_1"),
            ("production", "table_clean")} <= first
